"""Cleaning of position documents.

Each landed file holds one document. Documents missing the timestamp or a coordinate are
incomplete and dropped; the rest are parsed and either rejected with a reason or typed and
enriched (UTC time, hour of day, quadrant). Among valid documents the first arrival wins each
epoch second. Arrival order is the file name (it carries the fetch second), then the path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellarlake.constants import COORDINATE_TYPE, POSITION_TEXT_LIMITS
from stellarlake.functions import epoch_to_utc, is_number_text, quadrant, stripped, truncated_long
from stellarlake.operators.dedup import first_wins, later_arrivals
from stellarlake.schemas import POSITION_COLUMNS, POSITION_KEY
from stellarlake.sources.landing import earliest_copy, position_documents

ARRIVAL_ORDER = ["file_name", "file_path"]

# A timestamp holds as many microseconds before or after 1970 as a long does.
_MAX_EPOCH = (2 ** 63 - 1) // 1_000_000

REJECT_REASONS = ("malformed", "bad_timestamp", "bad_coordinate", "overflow", "too_long")


def _missing_list():
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in ("timestamp", "latitude", "longitude")]
    return F.concat_ws(",", *parts)


def validated_positions(landing: DataFrame) -> DataFrame:
    """Per landed copy: texts, completeness, reject reason and typed, enriched values.

    Each text is tested and converted once, in its own projection; the reason and the typed
    values then refer to those results.
    """
    docs = position_documents(landing)
    checked = docs.withColumns({
        "_ts_ok": F.coalesce(is_number_text("timestamp"), F.lit(False)),
        "_lat_ok": F.coalesce(is_number_text("latitude"), F.lit(False)),
        "_lon_ok": F.coalesce(is_number_text("longitude"), F.lit(False)),
    }).withColumns({
        "_ts": truncated_long("timestamp"),
        "_lat": F.when(F.col("_lat_ok"), stripped("latitude").try_cast(COORDINATE_TYPE)),
        "_lon": F.when(F.col("_lon_ok"), stripped("longitude").try_cast(COORDINATE_TYPE)),
        "_lat_d": F.when(F.col("_lat_ok"), stripped("latitude").try_cast("double")),
        "_lon_d": F.when(F.col("_lon_ok"), stripped("longitude").try_cast("double")),
    })
    incomplete = ~F.col("malformed") & (
        F.col("timestamp").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull())
    ts = F.col("_ts")
    bad_ts = ~F.col("_ts_ok") | ts.isNull() | (ts < -_MAX_EPOCH) | (ts > _MAX_EPOCH)
    too_long = F.lit(False)
    for c, limit in POSITION_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.octet_length(c) > limit, F.lit(False))
    reason = (F.when(F.col("malformed"), "malformed")
              .when(incomplete, None)
              .when(bad_ts, "bad_timestamp")
              .when(~F.col("_lat_ok") | ~F.col("_lon_ok"), "bad_coordinate")
              .when(F.col("_lat").isNull() | F.col("_lon").isNull(), "overflow")
              .when(too_long, "too_long"))
    out = checked.withColumns({"incomplete": incomplete, "reason": reason}).withColumns({
        "valid": ~F.col("malformed") & ~F.col("incomplete") & F.col("reason").isNull(),
    })
    typed_ok = F.col("valid")
    return out.withColumns({
        "timestamp_unix": F.when(typed_ok, ts),
        "latitude_value": F.when(typed_ok, F.col("_lat")),
        "longitude_value": F.when(typed_ok, F.col("_lon")),
        "quadrante": F.when(typed_ok, quadrant(F.col("_lat_d"), F.col("_lon_d"))),
        "missing": F.when(incomplete, _missing_list()),
        # Only a rejected file keeps its payload, so whole documents are not shuffled.
        "payload": F.when(F.col("reason").isNotNull(), F.col("payload")),
    }).withColumns({
        "timestamp_utc": epoch_to_utc("timestamp_unix"),
    }).withColumn("hora_utc", F.hour("timestamp_utc")).drop(
        "_ts_ok", "_lat_ok", "_lon_ok", "_ts", "_lat", "_lon", "_lat_d", "_lon_d")


def position_files(landing: DataFrame) -> DataFrame:
    """One row per distinct file (its earliest landed copy), validated."""
    return earliest_copy(validated_positions(landing))


def _clean_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "timestamp_unix", "timestamp_utc",
        F.col("latitude_value").alias("latitude"), F.col("longitude_value").alias("longitude"),
        "hora_utc", "quadrante", "message", "ingestion_ts", "source",
        *[c for c in df.columns if c in ARRIVAL_ORDER],
    )


def valid_positions(files: DataFrame) -> DataFrame:
    """Valid documents before first-wins, typed as stored, with their arrival order."""
    return files.where("valid").select(
        *ARRIVAL_ORDER, "landed_at", "timestamp_unix", "timestamp_utc",
        F.col("latitude_value").alias("latitude"), F.col("longitude_value").alias("longitude"),
        "hora_utc", "quadrante", "message", "ingestion_ts", "source")


def clean_positions_from_files(files: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    valid = valid_positions(files)
    values = [c for c in POSITION_COLUMNS if c not in POSITION_KEY]
    return first_wins(valid, POSITION_KEY, order, values).select(*POSITION_COLUMNS)


def clean_positions(landing: DataFrame) -> DataFrame:
    """One typed, validated, enriched row per epoch second; the first arrival wins."""
    return clean_positions_from_files(position_files(landing))


def scan_position_snapshots(landing: DataFrame) -> DataFrame:
    """Every distinct file once, with its name and the document's field texts."""
    files = earliest_copy(position_documents(landing))

    def text(c):
        return F.when(~F.col("malformed"), F.col(c)).alias(c)

    return files.select(
        "file_path", "file_name", "landed_at", "malformed",
        text("timestamp"), text("latitude"), text("longitude"),
        text("message"), text("ingestion_ts"), text("source"),
    )


def incomplete_positions(landing: DataFrame) -> DataFrame:
    """Well-formed documents missing the timestamp or a coordinate, with what is missing."""
    return position_files(landing).where("incomplete").select("file_path", "missing")


def position_rejects(landing: DataFrame) -> DataFrame:
    """Rejected files with the first reason that applies and the payload unchanged."""
    return position_files(landing).where(F.col("reason").isNotNull()) \
        .select("file_path", "reason", "payload")


def position_duplicates(landing: DataFrame) -> DataFrame:
    """Valid documents that lost first-wins to an earlier arrival of the same epoch second."""
    # Both sides of the winner join use exactly these columns, so they share one parse.
    valid = valid_positions(position_files(landing)).select(
        *ARRIVAL_ORDER, *POSITION_KEY, "latitude", "longitude")
    losers = later_arrivals(valid, POSITION_KEY, ARRIVAL_ORDER, ["latitude", "longitude"])
    return losers.select(
        "file_path", "timestamp_unix",
        F.col("winner_file_path").alias("winner_file_path"),
        (F.col("latitude").eqNullSafe(F.col("winner_latitude"))
         & F.col("longitude").eqNullSafe(F.col("winner_longitude"))).alias("same_position"),
    )


# The same cleaning in DuckDB SQL over ``position_landing``, for checking. DuckDB's JSON
# functions fail on invalid text, so a document is swapped for ``{}`` before extraction unless
# it is a valid JSON object.

_DUCKDB_NUMBER = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"

POSITION_FILES_SQL = rf"""
WITH landed AS (
  SELECT file_path, landed_at, payload,
         row_number() OVER (PARTITION BY file_path ORDER BY landed_at, md5(payload)) AS copy_rank
  FROM position_landing),
gated AS (
  SELECT file_path, landed_at, payload, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
         CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS j0
  FROM landed WHERE copy_rank = 1),
docs AS (
  SELECT *, NOT coalesce(json_type(j0) = 'OBJECT', false) AS malformed,
         CASE WHEN json_type(j0) = 'OBJECT' THEN j0 ELSE '{{}}' END AS j
  FROM gated),
fields AS (
  SELECT file_path, file_name, landed_at, payload, malformed,
         json_extract_string(j, '$.timestamp') AS ts,
         json_extract_string(j, '$.iss_position.latitude') AS lat,
         json_extract_string(j, '$.iss_position.longitude') AS lon,
         json_extract_string(j, '$.message') AS message,
         json_extract_string(j, '$._ingestion_ts') AS ingestion_ts,
         json_extract_string(j, '$._source') AS source
  FROM docs),
parsed AS (
  SELECT *,
         NOT malformed AND (ts IS NULL OR lat IS NULL OR lon IS NULL) AS incomplete,
         coalesce(regexp_full_match(ts, {_DUCKDB_NUMBER}), false) AS ts_ok,
         coalesce(regexp_full_match(lat, {_DUCKDB_NUMBER}), false)
           AND coalesce(regexp_full_match(lon, {_DUCKDB_NUMBER}), false) AS coords_ok,
         CAST(trunc(TRY_CAST(trim(ts) AS DECIMAL(38,9))) AS BIGINT) AS tsl,
         TRY_CAST(trim(lat) AS DECIMAL(10,6)) AS lat6,
         TRY_CAST(trim(lon) AS DECIMAL(10,6)) AS lon6,
         TRY_CAST(trim(lat) AS DOUBLE) AS latd,
         TRY_CAST(trim(lon) AS DOUBLE) AS lond
  FROM fields),
files AS (
  SELECT *,
         CASE WHEN malformed THEN 'malformed'
              WHEN incomplete THEN NULL
              WHEN NOT ts_ok OR tsl IS NULL OR tsl < -62135596800 OR tsl > 253402300799
                THEN 'bad_timestamp'
              WHEN NOT coords_ok THEN 'bad_coordinate'
              WHEN lat6 IS NULL OR lon6 IS NULL THEN 'overflow'
              WHEN coalesce(strlen(message) > 50, false) OR coalesce(strlen(source) > 50, false)
                   OR coalesce(strlen(ingestion_ts) > 30, false) THEN 'too_long'
         END AS reason
  FROM parsed),
valid AS (
  SELECT * FROM files WHERE NOT malformed AND NOT incomplete AND reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tsl ORDER BY file_name, file_path) AS arrival
  FROM valid)
"""

CLEAN_POSITIONS_SQL = POSITION_FILES_SQL + """
SELECT tsl AS timestamp_unix, make_timestamp(tsl * 1000000) AS timestamp_utc,
       lat6 AS latitude, lon6 AS longitude, CAST(hour(make_timestamp(tsl * 1000000)) AS INTEGER) AS hora_utc,
       (CASE WHEN latd >= 0 THEN 'N' ELSE 'S' END) || (CASE WHEN lond >= 0 THEN 'E' ELSE 'W' END)
         AS quadrante,
       message, ingestion_ts, source
FROM ranked WHERE arrival = 1
"""

INCOMPLETE_POSITIONS_SQL = POSITION_FILES_SQL + """
SELECT file_path,
       concat_ws(',', CASE WHEN ts IS NULL THEN 'timestamp' END,
                 CASE WHEN lat IS NULL THEN 'latitude' END,
                 CASE WHEN lon IS NULL THEN 'longitude' END) AS missing
FROM files WHERE incomplete
"""

POSITION_REJECTS_SQL = POSITION_FILES_SQL + """
SELECT file_path, reason, payload FROM files WHERE reason IS NOT NULL
"""

POSITION_DUPLICATES_SQL = POSITION_FILES_SQL + """
SELECT r.file_path, r.tsl AS timestamp_unix, w.file_path AS winner_file_path,
       (r.lat6 = w.lat6 AND r.lon6 = w.lon6) AS same_position
FROM ranked r JOIN ranked w ON r.tsl = w.tsl AND w.arrival = 1
WHERE r.arrival > 1
"""

STALE_TIMESTAMP_RUNS_SQL = POSITION_FILES_SQL + r"""
, fetched AS (
  SELECT tsl, lat, lon,
         try_strptime(regexp_extract(file_path, '_raw_([0-9]{8}_[0-9]{6})\.json$', 1),
                      '%Y%m%d_%H%M%S') AS fetch_time
  FROM parsed WHERE NOT malformed AND ts_ok AND tsl IS NOT NULL)
SELECT tsl AS timestamp_unix, count(*) AS files, min(fetch_time) AS first_fetch,
       max(fetch_time) AS last_fetch,
       (epoch_us(max(fetch_time)) - epoch_us(min(fetch_time))) // 1000000 AS span_seconds,
       count(DISTINCT {'lat': lat, 'lon': lon}) AS positions
FROM fetched GROUP BY tsl HAVING count(*) >= 2
"""

ALREADY_STORED_POSITIONS_SQL = POSITION_FILES_SQL + """
SELECT r.tsl AS timestamp_unix, s.latitude AS stored_latitude, s.longitude AS stored_longitude,
       r.lat6 AS landed_latitude, r.lon6 AS landed_longitude,
       (r.lat6 IS DISTINCT FROM s.latitude OR r.lon6 IS DISTINCT FROM s.longitude) AS differs
FROM ranked r JOIN iss_positions s ON s.timestamp_unix = r.tsl
WHERE r.arrival = 1
"""

SCAN_POSITION_SNAPSHOTS_SQL = POSITION_FILES_SQL + """
SELECT file_path, file_name, landed_at, malformed,
       CASE WHEN NOT malformed THEN ts END AS timestamp,
       CASE WHEN NOT malformed THEN lat END AS latitude,
       CASE WHEN NOT malformed THEN lon END AS longitude,
       CASE WHEN NOT malformed THEN message END AS message,
       CASE WHEN NOT malformed THEN ingestion_ts END AS ingestion_ts,
       CASE WHEN NOT malformed THEN source END AS source
FROM parsed
"""
