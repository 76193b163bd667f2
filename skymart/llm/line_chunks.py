"""Removal of repeated passages by hashed pairs of neighbouring lines.

A window of two lines rolls over each document; blank lines are passed over, so
they neither form nor end a passage.  A pair of lines, or one long line, that
occurs repeatedly stays in one place only, after its bytes have been compared.
Overlapping pairs join to one chunk, which is cut as a whole: a passage goes
from its first to its last line, wherever it stands and whatever is around it.
Single short lines stay: they repeat by chance.

Only built-in functions are used.  Hashes are counted before they are joined,
so a pair that a third of all documents share is one row to join with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.common import stored

#: Words from which a single line counts as a passage.
LONG_LINE_WORDS = 20
KEY = ["doc_id", "text_hash"]


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long")).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")


def _line_and_next(line: Column, i: Column) -> Column:
    """A line with the one after it, and whether both equal the line before."""
    after, before = F.get("rows", i + 1), F.get("rows", i - 1)
    again = (before["line"] == line["line"]) & (after["line"] == line["line"])
    return F.struct(line["at"].alias("at"), line["line"].alias("line"), after["at"].alias("to"), after["line"].alias("next"), F.coalesce(again, F.lit(False)).alias("again"))


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, pairs): per document its line pairs and long lines that also occur elsewhere.

    Each is (at, to, cut, hash): its two lines, equal for a long line, and the
    first line to cut.  That is the second one for a pair that overlaps an
    equal pair, so that of a line repeated in a row the pair to keep stays whole.
    """
    rows = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"))), lambda r: F.trim(r["line"]) != "")
    lines = docs.select(*KEY, rows.alias("rows")).select(*KEY, F.explode(F.transform("rows", _line_and_next)).alias("l")).select(*KEY, "l.*")
    pair = F.struct("at", "to", F.when(F.col("again"), F.col("to")).otherwise(F.col("at")).alias("cut"), F.xxhash64("line", "next").alias("hash"))
    long = F.struct("at", F.col("at").alias("to"), F.col("at").alias("cut"), F.xxhash64("line").alias("hash"))
    both = F.array(F.when(F.col("to").isNotNull(), pair), F.when(F.size(F.split("line", " ")) >= LONG_LINE_WORDS, long))
    pairs = stored(lines.select(*KEY, F.explode(both).alias("p")).filter("p is not null").select(*KEY, "p.*"), "pairs")
    shared = pairs.groupBy("hash").agg(F.count("*").alias("times")).filter("times > 1").select("hash")
    # A set, as rows that repeat an id and text bring the same pairs each.
    return pairs.join(shared, "hash").groupBy(*KEY).agg(F.collect_set(F.struct("at", "to", "cut", "hash")).alias("pairs"))


def _chunks(cuts: DataFrame) -> DataFrame:
    """(doc_id, text_hash, cuts): the ranges ``cut`` to ``to`` of each document, joined where they touch."""
    order = Window.partitionBy(*KEY).orderBy("cut", "to")
    reached = F.max("to").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("cut") > reached + 1, F.lit(True)).cast("int")
    chunks = cuts.withColumn("begins", begins).withColumn("chunk", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = chunks.groupBy(*KEY, "chunk").agg(F.min("cut").alias("first"), F.max("to").alias("last"))
    return chunks.groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("cuts"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with repeated chunks cut from ``text``, and ``removed_lines``, their number of lines.

    The occurrence in the document with the smallest id stays, of several
    there the first.  Blank lines within a chunk go with it.  Other columns
    stay as they are; a column of the name ``removed_lines`` is replaced.  Null
    and empty texts are left alone.  Equal rows that repeat an id are treated alike.
    """
    keyed = _keyed(docs)
    found = stored(repeated_pairs(keyed), "repeated")
    whole = lambda p: F.concat_ws("\n", F.get("lines", p["at"]), F.when(p["to"] > p["at"], F.get("lines", p["to"])))
    places = keyed.join(found, KEY).select(*KEY, F.split("text", "\n").alias("lines"), "pairs")
    places = places.select(*KEY, F.explode(F.transform("pairs", lambda p: F.struct(p["at"].alias("at"), p["to"].alias("to"), p["cut"].alias("cut"), p["hash"].alias("hash"), whole(p).alias("bytes")))).alias("p"))
    places = stored(places.select(*KEY, "p.*"), "places")
    keep = places.groupBy("hash", "bytes").agg(F.min(F.struct(*KEY, "at", "to")).alias("keep")).select("keep.*")
    cuts = _chunks(places.select(*KEY, "at", "to", "cut").join(keep, [*KEY, "at", "to"], "left_anti"))
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    own = own.select("row", F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-1).cast("long")).alias("doc_id"), F.xxhash64("row.text").alias("text_hash"))
    rows = own.join(cuts, KEY, "left").select("row", "cuts")
    inside = lambda i: F.exists("cuts", lambda c: (i >= c["first"]) & (i <= c["last"]))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~inside(i)), "\n"))
    removed = F.coalesce(F.aggregate("cuts", F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1), F.lit(0))
    others = [text.alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "removed_lines"]
    return rows.select(*others, removed.alias("removed_lines"))
