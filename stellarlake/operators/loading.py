"""Idempotent appends to the stored tables.

A stored table is a folder of Parquet files with a fixed schema and a natural key. Loading is
insert-if-absent: the batch is anti-joined with the stored keys, so a stored row always wins and
is never updated, and loading the same batch again inserts nothing. The new rows are
checkpointed before the append: a lazy plan evaluated after the append would otherwise see its
own output. Surrogate ids start above the stored maximum and are dense: each partition of the
new rows gets an offset equal to the rows of the partitions before it.
"""

from typing import Optional, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table at ``path`` with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_stored_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table, or an empty one with its schema when none exists yet."""
    if table_exists(spark, path, schema):
        return read_stored(spark, path, schema)
    return spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    try:
        read_stored(spark, path, schema).limit(0).collect()
        return True
    except AnalysisException:
        return False


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty stored table with the declared schema unless one exists at ``path``."""
    if not table_exists(spark, path, schema):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def max_id(stored: DataFrame) -> int:
    """Largest stored id, or 0 for an empty table (a scalar read from Parquet statistics)."""
    return stored.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).first()[0]


def occupied_ranges(rows: DataFrame, column: str, most: int = 16, cells: int = 1024) -> list[tuple]:
    """At most ``most`` ranges that hold every value of a date or integer column, in order.

    The column's whole range is cut into equal cells. The driver gets the least and the largest value
    of each cell in use, and the ranges part at the widest gaps between them.
    """
    is_date = isinstance(rows.schema[column].dataType, T.DateType)
    place = (F.unix_date(column) if is_date else F.col(column)).cast("double")
    lo, hi = rows.agg(F.min(place), F.max(place)).first()
    if lo is None:
        return []
    cell = F.floor((place - F.lit(lo)) / F.lit((hi - lo + 1) / cells))
    used = rows.where(F.col(column).isNotNull()).groupBy(cell.alias("_cell")).agg(
        F.min(column).alias("lo"), F.max(column).alias("hi")).orderBy("_cell").collect()
    gaps = sorted(range(1, len(used)), key=lambda i: used[i].lo - used[i - 1].hi, reverse=True)[:most - 1]
    edges = [0, *sorted(gaps), len(used)]
    return [(used[a].lo, used[b - 1].hi) for a, b in zip(edges, edges[1:])]


def unseen_rows(batch: DataFrame, stored: DataFrame, key: Sequence[str],
                range_column: Optional[str] = None) -> DataFrame:
    """Rows of ``batch`` whose key is not stored (exact comparison of the key values).

    With ``range_column`` (a key column that grows with time), the stored keys are first
    restricted to the ranges of that column that the batch occupies. The batch must then be
    materialised; the filter reaches the Parquet scan, whose statistics skip the files of other
    times, so neither an hourly load nor a single very old row reads the keys of all history.
    """
    stored_keys = stored.select(*key)
    if range_column is not None:
        inside = F.lit(False)
        for lo, hi in occupied_ranges(batch, range_column):
            inside = inside | F.col(range_column).between(lo, hi)
        stored_keys = stored_keys.where(inside)
    return batch.join(stored_keys.distinct(), list(key), "left_anti")


def with_dense_ids(rows: DataFrame, first_id: int, id_column: str = "id") -> DataFrame:
    """Add distinct ids ``first_id``, ``first_id + 1``, ... to materialised rows.

    ``rows`` must have a fixed partitioning (checkpointed or read from files), so that each
    partition holds the same rows whenever it is computed. Offsets come from a table with one
    row per partition.
    """
    pid = F.spark_partition_id()
    tagged = rows.withColumns({"_pid": pid, "_mono": F.monotonically_increasing_id()})
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mono").alias("_base"))
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = tagged.join(F.broadcast(offsets.select("_pid", "_off", "_base")), "_pid")
    new_id = (F.lit(first_id) + F.col("_off") + (F.col("_mono") - F.col("_base"))).cast("long")
    return joined.withColumn(id_column, new_id).drop("_pid", "_mono", "_off", "_base")


def with_ids_in_order(rows: DataFrame, first_id: int, order: Sequence[str]) -> DataFrame:
    """Ids ``first_id``, ``first_id + 1``, ... in the given order, the same ones whenever it is done again."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    return with_dense_ids(placed, first_id)


# Key column of each stored table that grows with time, used to bound the anti-join.
RANGE_COLUMNS = {"timestamp_unix": "timestamp_unix", "data_referencia": "data_referencia"}


def rows_to_append(spark: SparkSession, batch: DataFrame, stored: DataFrame,
                   key: Sequence[str], schema: T.StructType) -> DataFrame:
    """The rows an insert-if-absent load would append, with new ids, materialised."""
    base = max_id(stored)
    range_column = next((RANGE_COLUMNS[k] for k in key if k in RANGE_COLUMNS), None)
    batch = batch.checkpoint(eager=True)
    new = unseen_rows(batch, stored, key, range_column).checkpoint(eager=True)
    # ``new`` is checkpointed, so its partitions and the ids derived from them are stable.
    with_ids = with_dense_ids(new, base + 1)
    return with_ids.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def append_unseen(spark: SparkSession, batch: DataFrame, table_path: str,
                  key: Sequence[str], schema: T.StructType) -> DataFrame:
    """Append the rows of ``batch`` whose key is not yet stored; return the appended rows.

    Creates the table if absent. Rerunning with the same batch appends nothing, also after a
    run that stopped before or during the write.
    """
    create_table_if_absent(spark, table_path, schema)
    stored = read_stored(spark, table_path, schema)
    new = rows_to_append(spark, batch, stored, key, schema)
    # Sorted files keep tight key statistics, which later loads use to skip them.
    new.sortWithinPartitions(*key).write.mode("append").parquet(table_path)
    return new
