"""Prepares a corpus for training: drops poor documents, repeated passages,
near copies and benchmark leaks, then encodes what is left.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last one returns piece ids.  ``run`` writes every stage's
result to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm import decontaminate, line_chunks, near_dups, pieces, quality
from skymart.llm.common import stored, table
from skymart.llm.queries import tokenizer_file

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches LEAST_QUALITY."""
    model = quality.train(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that another one keeps; those of which nothing is left go.

    ``n_chars`` follows the new text.
    """
    rows = line_chunks.drop_repeated_chunks(docs).filter("removed_lines = 0 or trim(text) != ''")
    size = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return rows.withColumn("n_chars", size).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, as ids can be missing or repeated.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    groups = near_dups.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    kept = rows.select("row", F.col("doc.doc_id").alias("id")).join(groups, "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = decontaminate.benchmark_matches(F.col("text"), decontaminate.matchers(table(spark, folder, "benchmark")))
    return docs.filter(F.size(found) == 0)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``piece_ids`` of each document."""
    return docs.select("doc_id", pieces.encode_pieces(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("piece_ids"))


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
