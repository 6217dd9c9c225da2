"""Jobs over a data set folder holding the landing and stored tables.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs from that folder
and returns its result as a DataFrame; nothing is collected to the driver. Most are lazy. Jobs that
keep a store, a quarantine or an extract write it to a new folder and return what it holds.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.operators import approaches as A
from stellarlake.operators import (
    feed_history, forecasts, landing_views, loading, models, orbit, overlap, refresh,
    repair, reports, sampling, stored,
)
from stellarlake.operators import positions as P
from stellarlake.schemas import APPROACH_KEY, POSITION_KEY, POSITIONS_TABLE
from stellarlake.plans import cycle, reprocess
from stellarlake.sources import raw_store, tables
from stellarlake.workspace import new_work_dir, shuffles_sized_for


def _stored(spark: SparkSession, purpose: str, rows: DataFrame) -> DataFrame:
    path = new_work_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# Parsing and cleaning ------------------------------------------------------------------------

def scan_position_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = tables.position_landing(spark, tables_dir)
    if landing.isEmpty():
        raise ValueError("no position documents have landed")
    return P.scan_position_snapshots(landing)


def scan_feed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = tables.approach_landing(spark, tables_dir)
    if landing.isEmpty():
        raise ValueError("no feed documents have landed")
    return A.scan_feed_snapshots(landing)


def clean_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean positions, written with their quarantine and counts."""
    return cycle.write_clean_positions(
        spark, tables.position_landing(spark, tables_dir), new_work_dir(spark, "clean-positions"))


def clean_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean approaches, written with their quarantine and counts."""
    return cycle.write_clean_approaches(
        spark, tables.approach_landing(spark, tables_dir), new_work_dir(spark, "clean-approaches"))


def unnest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unnest_feed(tables.approach_landing(spark, tables_dir))


def parse_feed_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.parse_feed_measures(tables.approach_landing(spark, tables_dir))


def incomplete_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.incomplete_positions(tables.position_landing(spark, tables_dir))


def incomplete_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.incomplete_approaches(tables.approach_landing(spark, tables_dir))


def position_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, "position-quarantine", P.position_rejects(tables.position_landing(spark, tables_dir)))


def approach_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, "approach-quarantine", A.approach_rejects(tables.approach_landing(spark, tables_dir)))


def position_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.position_duplicates(tables.position_landing(spark, tables_dir))


def approach_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approach_duplicates(tables.approach_landing(spark, tables_dir))


# Loading ---------------------------------------------------------------------------------------

def already_stored_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = P.clean_positions(tables.position_landing(spark, tables_dir))
    stored = tables.stored_positions(spark, tables_dir).select(
        "timestamp_unix", F.col("latitude").alias("stored_latitude"),
        F.col("longitude").alias("stored_longitude"))
    return clean.join(stored, POSITION_KEY).select(
        "timestamp_unix", "stored_latitude", "stored_longitude",
        F.col("latitude").alias("landed_latitude"), F.col("longitude").alias("landed_longitude"),
        (~F.col("latitude").eqNullSafe(F.col("stored_latitude"))
         | ~F.col("longitude").eqNullSafe(F.col("stored_longitude"))).alias("differs"))


def already_stored_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = A.clean_approaches(tables.approach_landing(spark, tables_dir))
    stored = tables.stored_approaches(spark, tables_dir).select(
        *APPROACH_KEY, F.col("distancia_km").alias("stored_distancia_km"),
        F.col("velocidade_kms").alias("stored_velocidade_kms"))
    return clean.join(stored, APPROACH_KEY).select(
        *APPROACH_KEY, "stored_distancia_km",
        F.col("distancia_km").alias("landed_distancia_km"), "stored_velocidade_kms",
        F.col("velocidade_kms").alias("landed_velocidade_kms"),
        (~F.col("distancia_km").eqNullSafe(F.col("stored_distancia_km"))
         | ~F.col("velocidade_kms").eqNullSafe(F.col("stored_velocidade_kms"))).alias("differs"))


def assign_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = tables.stored_positions(spark, tables_dir)
    clean = P.clean_positions(tables.position_landing(spark, tables_dir))
    new = loading.rows_to_append(spark, clean, stored, POSITION_KEY, POSITIONS_TABLE)
    return new.select("timestamp_unix", "id")


# Reports ---------------------------------------------------------------------------------------

def q1_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_profile(tables.stored_positions(spark, tables_dir))


def q2_nearest_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nearest_approaches(tables.stored_approaches(spark, tables_dir))


def q3_monthly_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_distance(tables.stored_approaches(spark, tables_dir))


def q4_quadrant_extents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quadrant_extents(tables.stored_positions(spark, tables_dir))


def q5_hazard_speed_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hazard_speed_ranking(tables.stored_approaches(spark, tables_dir))


def hazardous_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hazardous(tables.stored_approaches(spark, tables_dir))


# Stored-table analyses -------------------------------------------------------------------------

def distance_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.distance_band_counts(tables.stored_approaches(spark, tables_dir))


def object_approach_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.object_approach_summary(tables.stored_approaches(spark, tables_dir))


def monthly_fastest_hazards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.monthly_fastest_hazards(tables.stored_approaches(spark, tables_dir))


def position_feed_gaps(spark: SparkSession, tables_dir: str, max_gap_seconds: int = 3600) -> DataFrame:
    return stored.position_feed_gaps(tables.stored_positions(spark, tables_dir), max_gap_seconds)


def implausible_position_jumps(spark: SparkSession, tables_dir: str, max_kms: float = 8.5) -> DataFrame:
    return stored.implausible_position_jumps(tables.stored_positions(spark, tables_dir), max_kms)


def daily_position_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.daily_position_coverage(tables.stored_positions(spark, tables_dir))


def quadrant_hour_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.quadrant_hour_rollup(tables.stored_positions(spark, tables_dir))


def approach_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.approach_times(tables.stored_approaches(spark, tables_dir))


def stored_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.stored_table_checks(tables.stored_positions(spark, tables_dir),
                                      tables.stored_approaches(spark, tables_dir))


def magnitude_diameter_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.magnitude_diameter_fit(tables.stored_approaches(spark, tables_dir))


def sample_positions_by_hour(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                             seed: int = 7) -> DataFrame:
    rows = tables.stored_positions(spark, tables_dir).select(
        "id", "timestamp_unix", "hora_utc", "latitude", "longitude")
    return sampling.stratified_sample(rows, "hora_utc", "id", fraction, seed)


def hazard_flag_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.hazard_flag_classifier(tables.stored_approaches(spark, tables_dir))


# Landing-table views ---------------------------------------------------------------------------

def late_landings(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    return landing_views.late_landings(tables.position_landing(spark, tables_dir),
                                       tables.approach_landing(spark, tables_dir), max_delay_seconds)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_views.redelivered_files(tables.position_landing(spark, tables_dir),
                                           tables.approach_landing(spark, tables_dir))


def stale_timestamp_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_views.stale_timestamp_runs(tables.position_landing(spark, tables_dir))


def land_raw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file, kept in a raw store with its payload unchanged."""
    store = new_work_dir(spark, "raw-documents")
    positions = tables.position_landing(spark, tables_dir)
    with shuffles_sized_for(positions):
        raw_store.append_raw_documents(spark, landing_views.land_raw_documents(
            positions, tables.approach_landing(spark, tables_dir)), store, mask_keys=False)
    return raw_store.read_raw_documents(spark, store)


def mask_api_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, "masked-feed", landing_views.mask_api_keys(tables.approach_landing(spark, tables_dir)))


def malformed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored(spark, "malformed-files", landing_views.malformed_documents(
        tables.position_landing(spark, tables_dir), tables.approach_landing(spark, tables_dir)))


def element_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_views.element_count_mismatch(tables.approach_landing(spark, tables_dir))


def request_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_views.request_windows(tables.approach_landing(spark, tables_dir))


def feed_window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_views.feed_window_coverage(tables.approach_landing(spark, tables_dir))


# Feed history ----------------------------------------------------------------------------------

def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_history.forecast_revisions(tables.approach_landing(spark, tables_dir))


def hazard_flag_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_history.hazard_flag_changes(tables.approach_landing(spark, tables_dir))


def object_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_history.object_catalog(tables.approach_landing(spark, tables_dir))


def approx_distinct_objects_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_history.approx_distinct_objects_monthly(tables.approach_landing(spark, tables_dir))


def approx_distance_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_history.approx_distance_quantiles_monthly(tables.approach_landing(spark, tables_dir))


def nearest_listed_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_history.nearest_listed_approach(tables.approach_landing(spark, tables_dir))


def object_signature_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_history.object_signature_changes(tables.approach_landing(spark, tables_dir))


def approach_distance_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.approach_distance_drift(tables.approach_landing(spark, tables_dir))


def hazard_watchlist(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return forecasts.hazard_watchlist(tables.approach_landing(spark, tables_dir), as_of)


def object_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_history.object_alias_groups(spark, tables.approach_landing(spark, tables_dir))


def refresh_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored approaches brought up to their latest forecasts, as the first version of a new table."""
    return refresh.ApproachVersions(spark, new_work_dir(spark, "approach-versions")).refresh(
        tables.approach_landing(spark, tables_dir), tables.stored_approaches(spark, tables_dir))


def monthly_object_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects in either and in both of any two months, from summaries stored by month."""
    return overlap.month_overlaps(overlap.add_documents(
        spark, tables.approach_landing(spark, tables_dir), new_work_dir(spark, "month-summaries")))


def monthly_orbit_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orbit.monthly_orbit_fit(tables.stored_positions(spark, tables_dir))


def repair_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log of the values that repaired copies of both stored tables change."""
    return repair.repair_stored_tables(spark, tables.stored_positions(spark, tables_dir),
                                       tables.stored_approaches(spark, tables_dir), new_work_dir(spark, "repaired"))


def reprocess_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What rebuilding both stored tables from raw documents would change."""
    return reprocess.reprocess_history(
        spark, tables.position_landing(spark, tables_dir), tables.approach_landing(spark, tables_dir),
        tables.stored_positions(spark, tables_dir), tables.stored_approaches(spark, tables_dir),
        new_work_dir(spark, "rebuilt"))


# Whole runs ------------------------------------------------------------------------------------

def row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    pos, neo = tables.position_landing(spark, tables_dir), tables.approach_landing(spark, tables_dir)
    return cycle.row_accounting(
        pos, neo, tables.stored_positions(spark, tables_dir), tables.stored_approaches(spark, tables_dir),
        cycle.ValidatedFeeds(pos, neo, materialise=True))


def run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cycle.run_reports(
        spark, tables.stored_positions(spark, tables_dir),
        tables.stored_approaches(spark, tables_dir), new_work_dir(spark, "reports"))


def clean_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both clean extracts written as CSV and read back with their types; returns the approaches."""
    positions, approaches = cycle.clean_csv_round_trip(
        spark, tables.approach_landing(spark, tables_dir),
        tables.position_landing(spark, tables_dir), new_work_dir(spark, "extracts"))
    _stored(spark, "positions-read-back", positions)
    return _stored(spark, "approaches-read-back", approaches)


def clean_positions_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-of-day profile straight from the landed position documents."""
    return reports.hourly_profile(P.clean_positions(tables.position_landing(spark, tables_dir)))


# The same in DuckDB SQL: the cleaned positions fed to the hourly profile.
CLEAN_POSITIONS_HOURLY_PROFILE_SQL = reports.HOURLY_PROFILE_SQL.replace(
    "FROM iss_positions", "FROM (" + P.CLEAN_POSITIONS_SQL + ") clean_positions")
