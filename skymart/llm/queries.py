"""The text operators applied to the whole tables of a folder.

Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names; they are read once and sent to the tasks.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymart.llm import decontaminate, fingerprints, hard_negatives, line_chunks, near_dups, packing, pieces, pseudonyms, quality, secrets, token_files, toxicity, vector_codes
from skymart.llm.common import crc_part, table
from skymart.storage import scratch_path

PSEUDONYM_KEY = "PSEUDONYM_KEY"


def tokenizer_file(name: str) -> bytes:
    """Content of a file in the tokenizer folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; the first of five id folds is held out of training."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(crc_part(F.col("doc_id"), 5) != 0)
    score = quality.quality_score(F.col("text"), quality.train(docs, labels))
    return docs.select("doc_id", (crc_part(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_dups.near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; the third of four id folds is held out of training."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(crc_part(F.col("doc_id"), 4) != 2)
    score = toxicity.toxicity_score(F.col("text"), toxicity.train(docs, labels))
    return docs.select("doc_id", (crc_part(F.col("doc_id"), 4) == 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, their number, and the text decoded from them again."""
    model = tokenizer_file("piece_bpe_32k.model")
    rows = table(spark, folder, "documents").select("doc_id", pieces.encode_pieces(F.col("text"), model).alias("piece_ids"))
    return rows.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), pieces.decode_pieces(F.col("piece_ids"), model).alias("decoded"))


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages removed that another one keeps."""
    return line_chunks.drop_repeated_chunks(table(spark, folder, "documents").select("doc_id", "text"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, positions, and a digest of the basic kinds' positions."""
    rows = secrets.find_secrets(table(spark, folder, "documents"))
    basic = [r.kind for r in secrets.BASE_RULES]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    digest = F.sha2(secrets.listed(F.filter("spans", lambda s: s["kind"].isin(basic))).cast("binary"), 256)
    return rows.select("doc_id", *[count(k).alias(f"n_{k}") for k in basic], digest.alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it contains, with edits and place."""
    found = decontaminate.benchmark_matches(F.col("text"), decontaminate.matchers(table(spark, folder, "benchmark")))
    return table(spark, folder, "documents").select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token sequences, and describe each one as read back from the files."""
    path = scratch_path(spark, "llm", f"tokens-{uuid.uuid4().hex}")
    token_files.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json").decode())
    return token_files.read_documents(spark, path)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how it compares with an edited and with the next text."""
    return fingerprints.compare_edits(table(spark, folder, "documents")).withColumn(
        "edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)
    ).drop("edited")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced, keyed by the environment variable ``PSEUDONYM_KEY`` if set."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), os.environ.get(PSEUDONYM_KEY, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in token sequences of equal length."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def vector_codes_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable vector, and a digest of the codebooks."""
    codes, books = vector_codes.compress(table(spark, folder, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def hard_negative_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh vector's label is shifted by one first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(table(spark, folder, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)
