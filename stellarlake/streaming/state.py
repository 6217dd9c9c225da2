"""Batch-keyed state of a stream: write-once partitions and a commit marker per batch.

Every output of micro-batch ``n`` lives in ``<state>/<name>/batch_id=n`` and is overwritten as
a whole when the batch is replayed, so a replay never adds rows twice. A batch whose outputs are
all written gets a commit marker; a replay of a committed batch reuses its outputs instead of
recomputing them against tables it has already changed.
"""

from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: Optional[int] = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch_id={batch_id}"

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def read(self, name: str) -> Optional[DataFrame]:
        """All batches of ``name`` with a ``batch_id`` column, or None before the first batch."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, batch_id))

    def _run(self, name: str, batch_id: int) -> str:
        """Folder of the run of batches that ends with ``batch_id``.

        Its length is the largest power of two that divides the number of batches so far.
        """
        return self.path(name if batch_id % 2 == 0 else f"{name}_runs", batch_id)

    def _runs(self, batches: int, first: int = 0) -> list[int]:
        """Last batches of the runs that together hold the batches from ``first`` up to ``batches``."""
        ends = []
        while batches > first:
            ends.append(batches - 1)
            batches &= batches - 1
        return ends

    def append(self, name: str, batch_id: int, df: DataFrame, order: str) -> None:
        """Write a batch's rows of a ledger that later batches read with ``earlier``, sorted by ``order``.

        Rows are merged into ever longer runs, so after n batches a reader opens at most log2(n) + 1
        folders, and each row has been written as often at most.
        """
        self.write(name, batch_id, df)
        if batch_id % 2:
            first = (batch_id + 1) & batch_id
            parts = [self.path(name, batch_id), *[self._run(name, i) for i in self._runs(batch_id, first)]]
            self.spark.read.schema(df.schema).parquet(*parts).repartitionByRange(order) \
                .sortWithinPartitions(order).write.mode("overwrite").parquet(self._run(name, batch_id))

    def earlier(self, name: str, batch_id: int) -> Optional[DataFrame]:
        """What batches before ``batch_id`` appended to a ledger, or None for the first batch."""
        runs = [self._run(name, i) for i in self._runs(batch_id)]
        return self.spark.read.parquet(*runs) if runs else None

    def committed(self, batch_id: int) -> bool:
        try:
            self.spark.read.parquet(self.path("_commits", batch_id)).limit(1).collect()
            return True
        except AnalysisException:
            return False

    def last_committed(self) -> Optional[int]:
        """The newest committed batch, or None."""
        commits = self.read("_commits")
        return None if commits is None else commits.agg(F.max("batch_id")).first()[0]

    def commit(self, batch_id: int) -> None:
        self.spark.range(1).select(F.lit(batch_id).alias("committed")) \
            .write.mode("overwrite").parquet(self.path("_commits", batch_id))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).limit(1).collect()
            return True
        except AnalysisException:
            return False
