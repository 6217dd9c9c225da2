"""Export of a stored table to a relational database over JDBC, and parallel read-back.

The target table is created with declared column types when absent. Appends are
insert-if-absent on the natural key, so exporting the same rows again inserts nothing. Reads
are split into ``partitions`` ranges of ``id`` so each range is its own query and task.
"""

from typing import Dict, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared types of the positions table in a relational target.
POSITIONS_COLUMN_TYPES = (
    "id BIGINT, timestamp_unix BIGINT, timestamp_utc TIMESTAMP, latitude DECIMAL(10,6), "
    "longitude DECIMAL(10,6), hora_utc INTEGER, quadrante VARCHAR(3), message VARCHAR(50), "
    "ingestion_ts VARCHAR(30), source VARCHAR(50)"
)


def read_table(spark: SparkSession, url: str, table: str, properties: Dict[str, str],
               partitions: int = 8, id_column: str = "id") -> DataFrame:
    """Read a JDBC table in ``partitions`` ranges of ``id_column``."""
    query = f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds"
    # Databases differ in the case of returned names; the two bounds are read by position.
    lo, hi = spark.read.jdbc(url, query, properties=properties).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=id_column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=partitions,
                           properties=properties)


def export_unseen(spark: SparkSession, df: DataFrame, url: str, table: str, key: Sequence[str],
                  column_types: str, properties: Dict[str, str]) -> DataFrame:
    """Append rows of ``df`` whose key the JDBC table lacks; create the table if absent."""
    try:
        stored = spark.read.jdbc(url, table, properties=properties)
    except Exception:  # the table does not exist yet; the append creates it
        stored = None
    new = df
    if stored is not None:
        names = {c.lower(): c for c in stored.columns}
        keys = stored.select(*[F.col(names[k.lower()]).alias(k) for k in key])
        new = df.join(keys, list(key), "left_anti")
    new = new.checkpoint(eager=True)
    new.write.mode("append").option("createTableColumnTypes", column_types) \
        .option("batchsize", 10000).jdbc(url, table, properties=properties)
    return new
