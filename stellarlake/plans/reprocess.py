"""Rebuild the stored tables from raw documents and list every difference.

After a change of the cleaning rules the tables can be rebuilt from the raw store. The rebuilt tables
are written beside the stored ones, with the ids that their keys have there, and each key that
differs is listed, so the change can be reviewed before any reader is switched over.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellarlake.constants import APPROACHES, POSITIONS
from stellarlake.operators import approaches as A
from stellarlake.operators import landing_views, loading
from stellarlake.operators import positions as P
from stellarlake.operators.dedup import first_wins
from stellarlake.schemas import APPROACH_KEY, APPROACHES_TABLE, POSITION_KEY, POSITIONS_TABLE
from stellarlake.sources import raw_store
from stellarlake.sources.landing import feed_documents
from stellarlake.workspace import stored_copy

#: Columns that say where a row came from, not what it says.
_NOT_COMPARED = {"id", "ingestion_ts", "source"}


def _rebuild(spark: SparkSession, clean: DataFrame, stored: DataFrame, key: list[str],
             schema: T.StructType, path: str) -> DataFrame:
    """Write the rebuilt table to ``path``; returns the keys that differ, with status and columns."""
    values = [c for c in schema.names if c not in [*key, "id"]]
    old = first_wins(stored, key, ["id"], values).select(*key, "id", F.struct(*values).alias("_old"))
    both = old.join(clean.select(*key, F.struct(*values).alias("_new")), key, "full").checkpoint()
    rows = both.where("_new IS NOT NULL").select("id", *key, "_new.*")
    added = loading.with_ids_in_order(rows.where("id IS NULL"), loading.max_id(stored) + 1, key)
    rows.where("id IS NOT NULL").unionByName(added).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
        .repartitionByRange(*key).sortWithinPartitions(*key).write.parquet(path)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c))
        for c in schema.names if c in values and c not in _NOT_COMPARED]))
    status = F.when(F.col("id").isNull(), "only_rebuilt").when(F.col("_new").isNull(), "only_stored").otherwise("changed")
    return both.withColumn("status", status).withColumn(
        "changed_columns", F.when(F.col("status") == "changed", changed).otherwise(F.array().cast("array<string>"))
    ).where("status <> 'changed' OR size(changed_columns) > 0").select(*key, "status", "changed_columns")


def reprocess_history(spark: SparkSession, position_landing: DataFrame, approach_landing: DataFrame,
                      stored_positions: DataFrame, stored_approaches: DataFrame, out_dir: str) -> DataFrame:
    """Keep all documents in ``out_dir``/raw, rebuild both tables from there, and list the differences.

    The stored tables are only read. Of stored rows that share a key the one with the smallest id counts.
    """
    raw_store.append_raw_documents(
        spark, landing_views.land_raw_documents(position_landing, approach_landing), f"{out_dir}/raw", mask_keys=False)
    # The store holds every file once, so no copies have to be brought together and compared. What is
    # parsed is stored, or filters on it would parse every document again.
    documents = raw_store.read_raw_documents(spark, f"{out_dir}/raw")
    files = stored_copy(P.validated_positions(documents.where(F.col("feed") == POSITIONS)).drop(
        "payload", "timestamp", "latitude", "longitude", "missing", "copy_hash"), "position-files")
    positions = _rebuild(spark, P.clean_positions_from_files(files), stored_positions,
                         POSITION_KEY, POSITIONS_TABLE, f"{out_dir}/iss_positions")
    files = stored_copy(feed_documents(documents.where(F.col("feed") == APPROACHES)).drop(
        "payload", "copy_hash"), "feed-files")
    clean = A.clean_approaches_from_valid(A.valid_approaches(A.feed_entries(files)))
    approaches = _rebuild(spark, clean, stored_approaches, APPROACH_KEY, APPROACHES_TABLE, f"{out_dir}/neo_objects")
    both = positions.withColumn("feed", F.lit(POSITIONS)).unionByName(
        approaches.withColumn("feed", F.lit(APPROACHES)), allowMissingColumns=True)
    return both.select("feed", *POSITION_KEY, *APPROACH_KEY, "status", "changed_columns")
