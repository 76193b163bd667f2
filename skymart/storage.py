"""Where the library keeps the tables it writes, and small storage helpers.

Stored tables live under the folder the session names in
``spark.checkpoint.dir``: on a cluster that is a shared file system every
executor can reach, and writing there cuts lineage so that lost executors
only recompute from the last written table.  A local session without such a
setting gets a fresh folder of its own; a cluster session without one is an
error, because a machine-local folder would not be visible to executors.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; stored tables need it"
            )
        root = tempfile.mkdtemp(prefix="skymart-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder."""
    return "/".join([checkpoint_root(spark), "skymart", *parts])


def fingerprint(*values: object) -> str:
    """Short stable hash naming a stored build of some inputs."""
    h = hashlib.sha1("|".join(map(str, values)).encode("utf-8"))
    return h.hexdigest()[:16]


def table_exists(spark: SparkSession, path: str, schema=None) -> bool:
    """True when a Parquet table can be read at ``path`` (with ``schema``, also an empty one)."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        reader.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write ``df`` as Parquet; ``partition_by`` names partition columns.  Overwriting replaces the whole table."""
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_years(df: DataFrame, path: str, years: Iterable[int]) -> None:
    """Make ``df`` the rows of source ``years`` in the table at ``path``; the files of other years are not touched.

    The table has a partition folder per ``SourceYear``.  Years without rows in
    ``df`` end up with an empty one.
    """
    present = {r[0] for r in df.select("SourceYear").distinct().collect()}
    if present:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("SourceYear").parquet(path)
    empty_years(df, path, [y for y in years if y not in present])


def write_years(df: DataFrame, path: str, years: Iterable[int], mode: str = "overwrite") -> None:
    """Write the rows of each of ``years`` to its own partition of the table at ``path``, or add them with mode ``append``.

    For large tables: a write to all partitions at once makes every task sort
    its rows by year first.
    """
    for year in years:
        df.filter(F.col("SourceYear") == year).drop("SourceYear").write.mode(mode).parquet(f"{path}/SourceYear={year}")


def empty_years(like: DataFrame, path: str, years: Iterable[int]) -> None:
    """Empty the partitions of source ``years`` in the table at ``path``, which has the columns of ``like``.

    Partitions without rows stay as they are; a table that doesn't exist yet gets an empty one.
    """
    years = list(years)
    if years and table_exists(like.sparkSession, path):
        filled = like.sparkSession.read.parquet(path).filter(F.col("SourceYear").isin(*years)).select("SourceYear").distinct()
        years = [r[0] for r in filled.collect()]
    else:
        years = years[:1]
    fields = [f for f in like.schema.fields if f.name != "SourceYear"]
    nothing = like.sparkSession.createDataFrame([], StructType(fields))
    for year in years:
        nothing.write.mode("overwrite").parquet(f"{path}/SourceYear={year}")


def input_state(spark: SparkSession, paths: Iterable[str]) -> str:
    """Short hash of the input files' paths, sizes and times of change, which differs once any of them does."""
    files = [spark.read.format("binaryFile").option("recursiveFileLookup", True).load(p).select("path", "length", "modificationTime") for p in paths]
    rows = files[0]
    for more in files[1:]:
        rows = rows.union(more)
    state = rows.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return fingerprint(*state)


def mark_done(spark: SparkSession, path: str) -> None:
    """Write a one-row marker table saying the build at ``path`` is complete."""
    spark.range(1).write.mode("overwrite").parquet(path + "/_built")


def is_done(spark: SparkSession, path: str) -> bool:
    return table_exists(spark, path + "/_built")


def rows_or_none(read: Callable[[], DataFrame]) -> int | None:
    """Number of rows that ``read`` gives, or None, with a warning, when its files are missing or damaged.

    Every column is read, as damage inside a file doesn't show in its footer.
    """
    try:
        rows = read()
        return rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).first()[0]
    except (PySparkException, Py4JJavaError) as error:
        log.warning("unreadable source: %s", str(error).splitlines()[0])
        return None
