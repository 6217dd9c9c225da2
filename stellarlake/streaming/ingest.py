"""Streams that ingest landing areas into the stored tables.

A landing area is a folder where the lander drops Parquet files of landed documents
(``file_path``, ``landed_at``, ``payload``), in landing order. Each stream reads it with a
declared schema and processes micro-batches with ``foreachBatch``:

1. copies of files seen in an earlier batch are dropped (a ledger of seen files is kept);
2. the batch is cleaned as in batch cleaning, arrival order being landed_at, file name, path;
3. rows whose key the stored table does not hold are given ids and logged for the batch,
   together with the quarantine and the per-batch deltas of the monitoring views;
4. the batch is committed, then the logged rows missing from the stored table are appended.

There is no watermark: files are accepted however late. The stored table is the dedup state,
so it does not grow in the stream's own state store.
"""

from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stellarlake.constants import APPROACHES, LUNAR_DISTANCE_KM, POSITIONS
from stellarlake.functions import (
    epoch_to_utc, fetch_time_from_name, utc_epoch_micros, utc_epoch_seconds,
)
from stellarlake.operators import approaches as A
from stellarlake.operators import feed_history, loading
from stellarlake.operators import positions as P
from stellarlake.schemas import (
    APPROACH_KEY, APPROACHES_TABLE, LANDING_SCHEMA, POSITION_KEY, POSITIONS_TABLE,
)
from stellarlake.streaming.state import BatchState
from stellarlake.workspace import shuffles_sized_for

POSITION_STREAM_ORDER = ["landed_at", "file_name", "file_path"]
APPROACH_STREAM_ORDER = ["landed_at", "file_name", "file_path", "date_position", "list_position"]


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing area as a stream of landed rows, oldest files first.

    A micro-batch takes all files that wait, or at most ``max_files_per_trigger``.
    """
    stream = spark.readStream.schema(LANDING_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    return stream.parquet(landing_dir)


def _fetch_day(path_col):
    return F.to_date(fetch_time_from_name(path_col))


def _unseen_files(state: BatchState, batch: DataFrame, batch_id: int) -> DataFrame:
    """Rows of files that no earlier batch has seen.

    The ledger of seen files grows with all history, so it is first restricted to the fetch
    days this batch carries; the ledger files of other days are skipped by their statistics.
    """
    seen = state.earlier("files", batch_id)
    if seen is None:
        return batch
    lo, hi = batch.select(_fetch_day(F.col("file_path")).alias("d")).agg(F.min("d"), F.max("d")).first()
    if lo is not None:
        seen = seen.where(F.col("fetch_day").between(lo, hi) | F.col("fetch_day").isNull())
    return batch.join(seen.select("file_path"), "file_path", "left_anti")


def _log_files(state: BatchState, landing: DataFrame, batch_id: int, feed: str) -> None:
    state.append("files", batch_id, landing.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at")).withColumns({
            "feed": F.lit(feed), "fetch_day": _fetch_day(F.col("file_path"))}), "fetch_day")


def _log_earliest_copies(state: BatchState, files: DataFrame, batch_id: int, feed: str) -> None:
    """Record the batch's files from rows that already hold one earliest copy per file."""
    state.append("files", batch_id, files.select("file_path", "landed_at").withColumns({
        "feed": F.lit(feed), "fetch_day": _fetch_day(F.col("file_path"))}), "fetch_day")


def _append_logged(spark: SparkSession, state: BatchState, batch_id: int, table_path: str,
                   key, schema) -> None:
    logged = state.read_batch("appended", batch_id).drop("batch_id")
    stored = loading.read_stored(spark, table_path, schema)
    range_column = next((loading.RANGE_COLUMNS[k] for k in key if k in loading.RANGE_COLUMNS), None)
    missing = loading.unseen_rows(logged, stored, key, range_column)
    missing.select(*[f.name for f in schema.fields]).sortWithinPartitions(*key) \
        .write.mode("append").parquet(table_path)


def _log_rejects(state: BatchState, files: DataFrame, batch_id: int) -> None:
    _log_earliest_copies(state, files, batch_id, POSITIONS)
    state.write("quarantine", batch_id, files.where(F.col("reason").isNotNull())
                .select("file_path", "reason", "payload"))


def quarantine_batch(spark: SparkSession, state_dir: str) -> Callable:
    """The ``foreachBatch`` function that collects rejected position files and loads nothing."""
    state = BatchState(spark, state_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        if not state.committed(batch_id):
            files = P.position_files(_unseen_files(state, batch, batch_id)).select(
                "file_path", "landed_at", "reason", "payload").persist()
            _log_rejects(state, files, batch_id)
            files.unpersist()
            state.commit(batch_id)

    return run


def position_batch(spark: SparkSession, table_path: str, state_dir: str) -> Callable:
    """The ``foreachBatch`` function of the position ingest."""
    state = BatchState(spark, state_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        loading.create_table_if_absent(spark, table_path, POSITIONS_TABLE)
        if not state.committed(batch_id):
            with shuffles_sized_for(batch):
                # Only parsed files are kept for reuse: whole payloads would fill a task's memory.
                files = P.position_files(_unseen_files(state, batch, batch_id)).persist()
                _log_rejects(state, files, batch_id)
                clean = P.clean_positions_from_files(files, POSITION_STREAM_ORDER)
                stored = loading.read_stored(spark, table_path, POSITIONS_TABLE)
                new = loading.rows_to_append(spark, clean, stored, POSITION_KEY, POSITIONS_TABLE)
                files.unpersist()
                state.write("appended", batch_id, new)
                state.write("profile", batch_id, _profile_delta(new))
                state.write("hours", batch_id, new.groupBy(hour_start("timestamp_utc").alias("hour_start"))
                    .agg(F.count(F.lit(1)).alias("positions")))
                state.commit(batch_id)
        _append_logged(spark, state, batch_id, table_path, POSITION_KEY, POSITIONS_TABLE)

    return run


def approach_batch(spark: SparkSession, table_path: str, state_dir: str) -> Callable:
    """The ``foreachBatch`` function of the approach ingest."""
    state = BatchState(spark, state_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        loading.create_table_if_absent(spark, table_path, APPROACHES_TABLE)
        if not state.committed(batch_id):
            files = A.feed_files(_unseen_files(state, batch, batch_id)).persist()
            _log_earliest_copies(state, files, batch_id, APPROACHES)
            entries = A.feed_entries(files)
            valid = A.valid_approaches(entries)
            clean = A.clean_approaches_from_valid(valid, APPROACH_STREAM_ORDER)
            stored = loading.read_stored(spark, table_path, APPROACHES_TABLE)
            new = loading.rows_to_append(spark, clean, stored, APPROACH_KEY, APPROACHES_TABLE)
            files.unpersist()
            state.write("appended", batch_id, new)
            state.write("alerts", batch_id, hazard_alerts(new))
            state.commit(batch_id)
        _append_logged(spark, state, batch_id, table_path, APPROACH_KEY, APPROACHES_TABLE)

    return run


def catalog_batch(spark: SparkSession, state_dir: str) -> Callable:
    """The ``foreachBatch`` function that keeps one current record per object.

    A file counts in one batch only, and what is kept of an object merges in any order: the last entry
    by file name, the first and last date listed, and the number of files.
    """
    state = BatchState(spark, state_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        if state.committed(batch_id):
            return
        with shuffles_sized_for(batch):
            # Paths are read again for the ledger: parsed documents would fill the memory if they were kept.
            landing = _unseen_files(state, batch, batch_id)
            _log_files(state, landing, batch_id, APPROACHES)
            records = feed_history.object_records(A.valid_approaches(A.feed_entries(A.feed_files(landing))))
            if batch_id:
                records = feed_history.merged_records(records.unionByName(state.read_batch("catalog", batch_id - 1)))
            state.write("catalog", batch_id, records)
            state.commit(batch_id)

    return run


def freshness_batch(spark: SparkSession, feed: str, state_dir: str) -> Callable:
    """The ``foreachBatch`` function that tracks how much of a feed has landed and how late."""
    state = BatchState(spark, state_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        if state.committed(batch_id):
            return
        landing = _unseen_files(state, batch, batch_id)
        _log_files(state, landing, batch_id, feed)
        state.write("landed", batch_id, batch.agg(F.max("landed_at").alias("last_landed"))
                    .withColumn("feed", F.lit(feed)))
        state.commit(batch_id)

    return run


def hour_start(ntz: str):
    """The UTC hour holding a ``timestamp_ntz``, computed on epoch seconds (no time zone)."""
    seconds = utc_epoch_seconds(ntz)
    return epoch_to_utc(F.floor(seconds / F.lit(3600)).cast("long") * F.lit(3600))


def _profile_delta(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hora_utc").agg(
        F.count(F.lit(1)).alias("n"), F.count("latitude").alias("n_lat"),
        F.count("longitude").alias("n_lon"),
        F.sum("latitude").alias("sum_lat"), F.sum("longitude").alias("sum_lon"))


def hazard_alerts(appended: DataFrame) -> DataFrame:
    return appended.where(F.col("is_perigoso") == 1).select(
        "neo_id", "nome", "data_referencia", "distancia_km", "velocidade_kms",
        F.round(F.col("distancia_km") / F.lit(LUNAR_DISTANCE_KM), 4).cast("decimal(18,4)").alias("distancia_lunar"))


def start(stream: DataFrame, batch_fn: Callable, checkpoint_dir: str,
          available_now: bool = True, processing_time: Optional[str] = None) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its progress kept in ``checkpoint_dir``."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def save_profile_base(spark: SparkSession, table_path: str, state_dir: str) -> None:
    """Keep the hour profile sums of the stored table as it was before the stream's first batch."""
    state = BatchState(spark, state_dir)
    if not state.exists("profile_base"):
        loading.create_table_if_absent(spark, table_path, POSITIONS_TABLE)
        _profile_delta(loading.read_stored(spark, table_path, POSITIONS_TABLE)) \
            .write.mode("overwrite").parquet(state.path("profile_base"))


# Views over the state: the results of the streams so far --------------------------------------

def appended_rows(spark: SparkSession, state_dir: str, schema) -> DataFrame:
    df = BatchState(spark, state_dir).read("appended")
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def hourly_profile(spark: SparkSession, state_dir: str) -> DataFrame:
    """The hour-of-day profile of the stored table after the last committed batch."""
    state = BatchState(spark, state_dir)
    parts = spark.read.parquet(state.path("profile_base"))
    deltas = state.read("profile")
    if deltas is not None:
        parts = parts.unionByName(deltas.drop("batch_id"))
    g = parts.groupBy("hora_utc").agg(
        F.sum("n").alias("total_registros"), F.sum("n_lat").alias("n_lat"),
        F.sum("n_lon").alias("n_lon"), F.sum("sum_lat").alias("sum_lat"),
        F.sum("sum_lon").alias("sum_lon"))
    return g.select(
        "hora_utc", "total_registros",
        F.round(F.col("sum_lat") / F.col("n_lat"), 4).cast("decimal(10,4)").alias("lat_media"),
        F.round(F.col("sum_lon") / F.col("n_lon"), 4).cast("decimal(10,4)").alias("lon_media"),
    ).orderBy(F.col("hora_utc").asc_nulls_last())


def event_hour_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    df = BatchState(spark, state_dir).read("hours")
    if df is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, positions bigint")
    return df.groupBy("hour_start").agg(F.sum("positions").cast("long").alias("positions"))


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    df = BatchState(spark, state_dir).read("quarantine")
    if df is None:
        return spark.createDataFrame([], "file_path string, reason string, payload string")
    return df.select("file_path", "reason", "payload")


def alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    df = BatchState(spark, state_dir).read("alerts")
    if df is None:
        return hazard_alerts(spark.createDataFrame([], APPROACHES_TABLE))
    return df.drop("batch_id")


def object_catalog(spark: SparkSession, state_dir: str) -> DataFrame:
    """The catalog after the last committed batch."""
    state = BatchState(spark, state_dir)
    last = state.last_committed()
    if last is None:
        return spark.createDataFrame([], feed_history.CATALOG_SCHEMA)
    return feed_history.catalog(state.read_batch("catalog", last))


def feed_freshness(spark: SparkSession, state_dirs: dict) -> DataFrame:
    """Per feed: files landed, newest landing, newest fetch and worst landing delay."""
    parts = []
    for feed, state_dir in state_dirs.items():
        state = BatchState(spark, state_dir)
        files = state.read("files")
        landed = state.read("landed")
        if files is None or landed is None:
            continue
        fetched = fetch_time_from_name(F.col("file_path"))
        delay = ((utc_epoch_micros("landed_at") - utc_epoch_seconds(fetched) * F.lit(1_000_000))
                 / F.lit(1_000_000)).cast("long")
        parts.append(files.select(
            F.lit(feed).alias("feed"), F.lit(1).alias("files"),
            F.lit(None).cast("timestamp").alias("last_landed"), fetched.alias("last_fetch"),
            delay.alias("max_delay_seconds")))
        parts.append(landed.select(
            F.lit(feed).alias("feed"), F.lit(0).alias("files"), "last_landed",
            F.lit(None).cast("timestamp_ntz").alias("last_fetch"),
            F.lit(None).cast("long").alias("max_delay_seconds")))
    if not parts:
        return spark.createDataFrame([], "feed string, files bigint, last_landed timestamp, "
                                         "last_fetch timestamp_ntz, max_delay_seconds bigint")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("feed").agg(
        F.sum("files").cast("long").alias("files"), F.max("last_landed").alias("last_landed"),
        F.max("last_fetch").alias("last_fetch"), F.max("max_delay_seconds").alias("max_delay_seconds"))
