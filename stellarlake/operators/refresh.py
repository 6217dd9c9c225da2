"""Refresh stored approaches to their latest forecasts, and keep what was replaced.

A load never changes a stored row, so stored forecasts age. A refresh compares every stored row with
the latest valid forecast of its key and writes a new version of the table. Versions share what did
not change: rows are kept by version and month, and each version lists where its months are. A
refresh so rewrites only months in which a row changed. A version counts once it is committed; a
refresh that stopped is done again from the last committed version, with the same result.
"""

from functools import reduce
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.functions import iso_to_utc, month_text
from stellarlake.operators import approaches as A
from stellarlake.operators import loading
from stellarlake.operators.dedup import first_wins
from stellarlake.schemas import APPROACH_COLUMNS, APPROACH_KEY, APPROACHES_TABLE
from stellarlake.streaming.state import BatchState

#: Columns that say where a row came from, not what it says.
_ORIGIN = ["ingestion_ts", "source"]
_VALUES = [c for c in APPROACH_COLUMNS if c not in APPROACH_KEY]


def latest_forecasts(valid: DataFrame) -> DataFrame:
    """The last valid entry of every (object, date) in arrival order, typed as stored."""
    last = F.max(F.struct(*A.ARRIVAL_ORDER, *_VALUES)).alias("_last")
    return valid.groupBy(*APPROACH_KEY).agg(last).select(*APPROACH_KEY, *[f"_last.{c}" for c in _VALUES])


def refreshed(stored: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row per key with ``action``; inserted rows have no id yet.

    Of stored rows that share a key the one with the smallest id counts. A row fetched later than
    the forecast stays as it is.
    """
    old = first_wins(stored, APPROACH_KEY, ["id"], _VALUES).select(
        *APPROACH_KEY, "id", F.struct(*_VALUES).alias("_old"))
    new = forecasts.select(*APPROACH_KEY, F.struct(*_VALUES).alias("_new"))
    differs = reduce(lambda a, b: a | b, [
        ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")) for c in _VALUES if c not in _ORIGIN])
    newer = F.coalesce(iso_to_utc("_old.ingestion_ts") > iso_to_utc("_new.ingestion_ts"), F.lit(False))
    action = (F.when(F.col("id").isNull(), "inserted")
              .when(F.col("_new").isNotNull() & differs & ~newer, "updated").otherwise("unchanged"))
    kept = F.when(F.col("action") == "unchanged", F.col("_old")).otherwise(F.col("_new"))
    return (old.join(new, APPROACH_KEY, "full").withColumn("action", action).withColumn("_row", kept)
            .select("id", *APPROACH_KEY, "_row.*", "action"))


class ApproachVersions:
    """Versions of the approaches table under ``root``, the newest committed one being current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.state = spark, BatchState(spark, root)

    def latest(self) -> int:
        """Number of the newest committed version; 0 if there is none."""
        return self.state.last_committed() or 0

    def rows(self, version: int) -> DataFrame:
        """The table as of ``version``; only the folders of its months are read."""
        places = self.state.read_batch("months", version).collect() if version else []  # one row a month
        if not places:
            return self.spark.createDataFrame([], APPROACHES_TABLE)
        paths = [f"{self.state.path('rows', p.version)}/mes={p.mes}" for p in places]
        return self.spark.read.schema(APPROACHES_TABLE).parquet(*paths)

    def history(self) -> Optional[DataFrame]:
        """Every replaced row with the version (``batch_id``) that replaced it."""
        return self.state.read("history")

    def refresh(self, approach_landing: DataFrame, first: DataFrame) -> DataFrame:
        """Write the next version and return its rows with ``action``.

        ``first`` is the stored table to start from while there is no version yet.
        """
        before = self.latest()
        version, stored = before + 1, self.rows(before) if before else first.select(*APPROACHES_TABLE.names)
        valid = A.valid_approaches(A.feed_entries(A.feed_files(approach_landing)))
        merged = refreshed(stored, latest_forecasts(valid)).checkpoint()
        # Ids follow the key, so a refresh that is done again gives the same ones.
        inserted = loading.with_ids_in_order(merged.where("action = 'inserted'"), loading.max_id(stored) + 1, APPROACH_KEY)
        columns = [F.col(f.name).cast(f.dataType) for f in APPROACHES_TABLE.fields]
        self.state.write("refresh", version, merged.where("action <> 'inserted'").unionByName(inserted)
                         .select(*columns, "action"))
        rows = self.state.read_batch("refresh", version).withColumn("mes", month_text("data_referencia"))
        self.state.write("history", version, stored.join(
            rows.where("action = 'unchanged'").select("id"), "id", "left_anti").select(*columns))
        changed = self.state.read_batch("history", version).select(month_text("data_referencia").alias("mes")) \
            .union(rows.where("action = 'inserted'").select("mes")).distinct()
        months = rows.select("mes").distinct()
        if before:
            same = self.state.read_batch("months", before).join(changed, "mes", "left_anti").join(months, "mes", "left_semi")
            months = months.join(changed, "mes", "left_semi").withColumn("version", F.lit(version)).unionByName(same)
            rewritten = rows.join(changed, "mes", "left_semi")
        else:
            months, rewritten = months.withColumn("version", F.lit(version)), rows
        rewritten.drop("action").repartitionByRange("mes", *APPROACH_KEY).sortWithinPartitions("mes", *APPROACH_KEY) \
            .write.mode("overwrite").partitionBy("mes").parquet(self.state.path("rows", version))
        self.state.write("months", version, months)
        self.state.commit(version)
        return rows.drop("mes")
