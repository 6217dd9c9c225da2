"""Shared working folders of a job.

Intermediate results that must survive the loss of an executor are written under the folder the
cluster names in ``spark.checkpoint.dir``; a job never falls back to a machine-local folder.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


TASK_BYTES = 32 << 20


@contextmanager
def shuffles_sized_for(landing: DataFrame) -> Iterator[None]:
    """Jobs run inside shuffle to a task at least for every ``TASK_BYTES`` of payload in ``landing``.

    With a fixed number, each task gets more the more has landed, until it spills or fails.
    """
    conf, name = landing.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(name)
    size = landing.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    conf.set(name, str(max(int(before), size // TASK_BYTES + 1)))
    try:
        yield
    finally:
        conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error if none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not created yet)."""
    return f"{checkpoint_root(spark)}/stellarlake/{purpose}-{uuid.uuid4().hex}"


def stored_copy(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` computed once and read back from a new working folder."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
