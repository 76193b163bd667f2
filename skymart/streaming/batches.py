"""Tables that a stream writes batch by batch, so that a replayed batch replaces itself.

Every micro-batch has a folder of its own in each table.  A batch replayed
after a failure writes the same folders again, which keeps results exact
across stops and restarts.  Readers merge the batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skymart.storage import table_exists

MERGES = "last_batch bigint"


@dataclass
class BatchTables:
    """The tables of one stream under ``root``; the last one written of a batch makes it complete."""

    spark: SparkSession
    root: str

    def start(
        self,
        stream: DataFrame,
        split: Callable[[DataFrame, Callable[[str], DataFrame]], Iterable[tuple[str, DataFrame]]],
        checkpoint: str,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Write the tables that ``split`` makes of each micro-batch of ``stream``, in its order.

        ``split`` gets the batch, and a function that returns a table of the
        batch already written.  Batches aren't kept in memory: a table reads the
        columns it needs from the landed files, or builds on an earlier table.
        """

        def write_batch(batch: DataFrame, number: int) -> None:
            def written(name: str) -> DataFrame:
                return batch.sparkSession.read.parquet(f"{self.root}/{name}/batch={number}")

            for name, rows in split(batch, written):
                rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={number}")

        writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def read(self, name: str) -> DataFrame:
        """Rows of all batches of table ``name``, with their ``batch``."""
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        last = self._last_merged()
        if last is None:
            return rows
        return self.spark.read.parquet(f"{self.root}/merged-{last}/{name}").unionByName(rows.filter(F.col("batch") > last))

    def latest(self, name: str) -> DataFrame:
        """Rows of table ``name`` from the batch with each file's latest delivery.

        Table ``deliveries`` names these: one row per batch and ``src_file``,
        with the latest ``received_at``.  A delivery that came twice counts once.
        """
        newest = F.max(F.struct("received_at", "batch")).alias("newest")
        files = self.read("deliveries").groupBy("src_file").agg(newest).select("src_file", "newest.batch")
        return self.read(name).join(files, ["src_file", "batch"], "left_semi")

    def merge(self, names: Sequence[str]) -> None:
        """Rewrite what ``latest`` returns of tables ``names`` in few files, which readers then use.

        Meant to run now and then, also beside the stream.  Merged batches stay
        on disk for whoever keeps the storage tidy, but are no longer read.
        """
        last = self.read("deliveries").agg(F.max("batch")).first()[0]
        if last is None or last == self._last_merged():
            return
        for name in (*names, "deliveries"):
            self.latest(name).filter(F.col("batch") <= last).write.mode("overwrite").parquet(f"{self.root}/merged-{last}/{name}")
        self.spark.createDataFrame([(last,)], MERGES).coalesce(1).write.mode("append").parquet(f"{self.root}/merges")

    def _last_merged(self) -> int | None:
        path = f"{self.root}/merges"
        if not table_exists(self.spark, path, MERGES):
            return None
        return self.spark.read.schema(MERGES).parquet(path).agg(F.max("last_batch")).first()[0]
