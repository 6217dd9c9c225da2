"""DuckDB SQL of the jobs whose results SQL can state, keyed by job name."""

from stellarlake.operators import approaches, feed_history, forecasts, positions, reports, stored
from stellarlake.plans import jobs

DUCKDB_SQL = {
    "clean_positions": positions.CLEAN_POSITIONS_SQL,
    "clean_positions_hourly_profile": jobs.CLEAN_POSITIONS_HOURLY_PROFILE_SQL,
    "incomplete_positions": positions.INCOMPLETE_POSITIONS_SQL,
    "position_rejects": positions.POSITION_REJECTS_SQL,
    "position_duplicates": positions.POSITION_DUPLICATES_SQL,
    "clean_approaches": approaches.CLEAN_APPROACHES_SQL,
    "incomplete_approaches": approaches.INCOMPLETE_APPROACHES_SQL,
    "approach_rejects": approaches.APPROACH_REJECTS_SQL,
    "approach_duplicates": approaches.APPROACH_DUPLICATES_SQL,
    "parse_feed_measures": approaches.PARSE_FEED_MEASURES_SQL,
    "forecast_revisions": feed_history.FORECAST_REVISIONS_SQL,
    "hazard_flag_changes": feed_history.HAZARD_FLAG_CHANGES_SQL,
    "object_catalog": feed_history.OBJECT_CATALOG_SQL,
    "object_signature_changes": feed_history.OBJECT_SIGNATURE_CHANGES_SQL,
    "approach_distance_drift": forecasts.APPROACH_DISTANCE_DRIFT_SQL,
    "hazard_watchlist": forecasts.HAZARD_WATCHLIST_SQL,
    "q1_hourly_profile": reports.HOURLY_PROFILE_SQL,
    "q2_nearest_approaches": reports.NEAREST_APPROACHES_SQL,
    "q3_monthly_distance": reports.MONTHLY_DISTANCE_SQL,
    "q4_quadrant_extents": reports.QUADRANT_EXTENTS_SQL,
    "q5_hazard_speed_ranking": reports.HAZARD_SPEED_RANKING_SQL,
    "hazardous_approaches": reports.HAZARDOUS_SQL,
    "distance_band_counts": stored.DISTANCE_BAND_COUNTS_SQL,
    "object_approach_summary": stored.OBJECT_APPROACH_SUMMARY_SQL,
    "monthly_fastest_hazards": stored.MONTHLY_FASTEST_HAZARDS_SQL,
    "position_feed_gaps": stored.POSITION_FEED_GAPS_SQL,
    "daily_position_coverage": stored.DAILY_POSITION_COVERAGE_SQL,
    "quadrant_hour_rollup": stored.QUADRANT_HOUR_ROLLUP_SQL,
    "stored_table_checks": stored.STORED_TABLE_CHECKS_SQL,
    "stale_timestamp_runs": positions.STALE_TIMESTAMP_RUNS_SQL,
    "already_stored_positions": positions.ALREADY_STORED_POSITIONS_SQL,
    "already_stored_approaches": approaches.ALREADY_STORED_APPROACHES_SQL,
    "scan_feed_snapshots": approaches.SCAN_FEED_SNAPSHOTS_SQL,
    "element_count_mismatch": approaches.ELEMENT_COUNT_MISMATCH_SQL,
    "nearest_listed_approach": approaches.NEAREST_LISTED_APPROACH_SQL,
    "scan_position_snapshots": positions.SCAN_POSITION_SNAPSHOTS_SQL,
    "unnest_feed": approaches.UNNEST_FEED_SQL,
    "magnitude_diameter_fit": stored.MAGNITUDE_DIAMETER_FIT_SQL,
    "implausible_position_jumps": stored.IMPLAUSIBLE_POSITION_JUMPS_SQL,
    "approach_times": stored.APPROACH_TIMES_SQL,
}
