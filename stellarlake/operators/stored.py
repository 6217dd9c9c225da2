"""Analyses of the stored tables: coverage, gaps, jumps, rollups, summaries and checks.

Neighbouring positions are found without a global sort: timestamps are grouped by UTC day (a day
holds at most 86,400 distinct seconds, so each window partition is bounded), the predecessor
inside a day comes from ``lag``, and the first row of a day takes the last row of the nearest
earlier day from a table with one row per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellarlake.constants import LUNAR_DISTANCE_KM
from stellarlake.functions import epoch_to_utc, haversine_km, month_text

_DAY = 86400


def with_predecessor(df: DataFrame, ts: str, carried: list) -> DataFrame:
    """Add ``prev_<c>`` for ``ts`` and ``carried``: values of the row with the next smaller ``ts``.

    ``ts`` must be unique. Rows are windowed per day of ``ts``; the first row of each day gets
    the last row of the previous non-empty day through a join with a per-day table.
    """
    cols = [ts] + list(carried)
    day = F.floor(F.col(ts) / F.lit(_DAY)).cast("long")
    d = df.select(*cols).withColumn("_day", day)
    w = Window.partitionBy("_day").orderBy(ts)
    inside = d.withColumns({f"prev_{c}": F.lag(c).over(w) for c in cols})
    last_of_day = d.groupBy("_day").agg(F.max_by(F.struct(*cols), F.col(ts)).alias("_last"))
    days = Window.orderBy("_day")
    # One row per day with data: a running window over it is small and bounded by the span.
    prev_day = last_of_day.select(
        "_day", F.lag("_last").over(days).alias("_prev_last"))
    joined = inside.join(prev_day, "_day", "left")
    first_of_day = F.col(f"prev_{ts}").isNull()
    return joined.select(*cols, *[
        F.when(first_of_day, F.col(f"_prev_last.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
        for c in cols])


def position_feed_gaps(positions: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct timestamps more than ``max_gap_seconds`` apart."""
    ts = positions.select("timestamp_unix").distinct()
    pairs = with_predecessor(ts, "timestamp_unix", [])
    return pairs.where(F.col("timestamp_unix") - F.col("prev_timestamp_unix") > max_gap_seconds) \
        .select(F.col("prev_timestamp_unix").alias("gap_start"),
                F.col("timestamp_unix").alias("gap_end"),
                (F.col("timestamp_unix") - F.col("prev_timestamp_unix")).alias("gap_seconds"))


def implausible_position_jumps(positions: DataFrame, max_kms: float = 8.5) -> DataFrame:
    """Consecutive stored positions whose implied ground speed exceeds ``max_kms``."""
    pairs = with_predecessor(
        positions.select("timestamp_unix", F.col("latitude").cast("double").alias("lat"),
                         F.col("longitude").cast("double").alias("lon")),
        "timestamp_unix", ["lat", "lon"])
    dist = haversine_km("prev_lat", "prev_lon", "lat", "lon")
    secs = F.col("timestamp_unix") - F.col("prev_timestamp_unix")
    out = pairs.where(F.col("prev_timestamp_unix").isNotNull()).select(
        "timestamp_unix", "prev_timestamp_unix", dist.alias("distance_km"),
        secs.alias("seconds"))
    out = out.withColumn("speed_kms", F.col("distance_km") / F.col("seconds"))
    return out.where(F.col("speed_kms") > max_kms)


def daily_position_coverage(positions: DataFrame) -> DataFrame:
    """Per UTC day: stored positions, distinct hours covered, first and last epoch second."""
    return positions.groupBy(F.to_date("timestamp_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct(F.hour("timestamp_utc")).cast("int").alias("hours_covered"),
        F.min("timestamp_unix").alias("first_ts"),
        F.max("timestamp_unix").alias("last_ts"),
    )


def quadrant_hour_rollup(positions: DataFrame) -> DataFrame:
    """Counts per (quadrant, hour), per quadrant and overall; stored NULLs are values."""
    cells = positions.groupBy("quadrante", "hora_utc").agg(F.count(F.lit(1)).alias("positions"))
    quadrants = cells.groupBy("quadrante").agg(F.sum("positions").alias("positions"))
    # Its own aggregate, since a grouped one has no row for an empty table.
    total = cells.agg(F.coalesce(F.sum("positions"), F.lit(0)).alias("positions"))

    def level(df, name):
        return df.select(F.lit(name).alias("level"), *[
            F.col(c) if c in df.columns else F.lit(None).cast(cells.schema[c].dataType).alias(c)
            for c in cells.columns])
    return level(cells, "cell").unionByName(level(quadrants, "quadrant")).unionByName(level(total, "all"))


def distance_band_counts(approaches: DataFrame) -> DataFrame:
    """Approaches per month, lunar-distance band and hazard flag."""
    km = F.col("distancia_km")
    band = (F.when(km.isNull(), "unknown")
            .when(km < LUNAR_DISTANCE_KM, "<1").when(km < 5 * LUNAR_DISTANCE_KM, "1-5")
            .when(km < 20 * LUNAR_DISTANCE_KM, "5-20").otherwise(">=20"))
    return approaches.groupBy(
        month_text("data_referencia").alias("mes_referencia"), band.alias("band"),
        F.coalesce(F.col("is_perigoso") == 1, F.lit(False)).alias("hazardous"),
    ).agg(F.count(F.lit(1)).alias("approaches"))


def object_approach_summary(approaches: DataFrame) -> DataFrame:
    """One line per stored object id (exact text)."""
    return approaches.groupBy("neo_id").agg(
        F.count(F.lit(1)).alias("approaches"),
        F.min("data_referencia").alias("first_date"),
        F.max("data_referencia").alias("last_date"),
        F.min("distancia_km").alias("min_distancia_km"),
        F.max("velocidade_kms").alias("max_velocidade_kms"),
        F.coalesce(F.max(F.col("is_perigoso") == 1), F.lit(False)).alias("ever_hazardous"),
        F.count_distinct("nome").cast("int").alias("name_variants"),
    )


def monthly_fastest_hazards(approaches: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` fastest hazardous approaches of each month, ties at the cut kept.

    ``rank() <= top`` inside a partition is planned with a group limit on both sides of the
    shuffle, so a month with many rows is cut down before it reaches one task.
    """
    rows = approaches.where((F.col("is_perigoso") == 1) & F.col("velocidade_kms").isNotNull()) \
        .withColumn("mes_referencia", month_text("data_referencia"))
    w = Window.partitionBy("mes_referencia").orderBy(F.col("velocidade_kms").desc())
    return rows.withColumn("rank_in_month", F.rank().over(w)) \
        .where(F.col("rank_in_month") <= top) \
        .select("mes_referencia", "neo_id", "data_referencia", "velocidade_kms",
                F.col("rank_in_month").cast("int"))


_MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_FULL_TIME = rf"^([0-9]{{4}})-({_MONTHS})-([0-9]{{1,2}}) ([0-9]{{1,2}}):([0-9]{{2}})$"


def approach_time(text) -> "F.Column":
    """Approach time text as a UTC ``timestamp_ntz``: ``2026-Jun-30 04:05`` or ``2026-06-30``.

    Month names are English and matched in any case; blanks around the text are ignored;
    anything else, or an impossible date, gives NULL.
    """
    t = F.lower(F.trim(text))

    def part(i):
        return F.regexp_extract(t, _FULL_TIME, i)

    month_no = F.array_position(F.split(F.lit(_MONTHS), r"\|"), part(2)).cast("int")
    as_minute = F.try_make_timestamp_ntz(
        part(1).try_cast("int"), month_no, part(3).try_cast("int"), part(4).try_cast("int"),
        part(5).try_cast("int"), F.lit(0))
    date_only = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                       F.try_to_date(t, "yyyy-MM-dd").cast("timestamp_ntz"))
    return F.when(t.rlike(_FULL_TIME), as_minute).otherwise(date_only)


def approach_times(approaches: DataFrame) -> DataFrame:
    """Stored approach time text turned into a timestamp; whether it falls on the date key."""
    at = approach_time(F.col("data_aproximacao"))
    return approaches.select("id", "data_aproximacao", at.alias("approach_at"),
                             "data_referencia").select(
        "id", "data_aproximacao", "approach_at",
        (F.to_date("approach_at") == F.col("data_referencia")).alias("same_day"))


def _text_problems(df: DataFrame, table: str, text_columns: list) -> DataFrame:
    checks = []
    for problem, test in (("nan_text", lambda c: F.col(c) == "nan"),
                          ("empty_text", lambda c: F.col(c) == "")):
        hit = F.lit(False)
        for c in text_columns:
            hit = hit | F.coalesce(test(c), F.lit(False))
        checks.append(F.when(hit, F.lit(problem)))
    return df.select(F.lit(table).alias("table"), "id", F.explode(F.array(*checks)).alias("problem"))


def letter_ok(letter, value, positive: str, negative: str):
    expected = F.when(value >= 0, positive).otherwise(negative)
    # A stored zero may carry either letter.
    return (letter == expected) | ((value == 0) & letter.isin(positive, negative))


def stored_table_checks(positions: DataFrame, approaches: DataFrame) -> DataFrame:
    """Stored rows breaking the derivation rules or carrying text left by a text round trip."""
    q = F.col("quadrante")
    q_ok = (F.length(q) == 2) \
        & letter_ok(F.substring(q, 1, 1), F.col("latitude"), "N", "S") \
        & letter_ok(F.substring(q, 2, 1), F.col("longitude"), "E", "W")
    pos_checks = [
        F.when(F.col("hora_utc").isNull() | (F.col("hora_utc") != F.hour("timestamp_utc")),
               F.lit("hour_mismatch")),
        F.when(q.isNull() | ~F.coalesce(q_ok, F.lit(False)), F.lit("quadrant_mismatch")),
        F.when(~F.coalesce(F.col("timestamp_utc") == epoch_to_utc("timestamp_unix"), F.lit(False)),
               F.lit("time_mismatch")),
    ]
    pos = positions.select(F.lit("iss_positions").alias("table"), "id",
                           F.explode(F.array(*pos_checks)).alias("problem"))
    pos_text = _text_problems(positions, "iss_positions",
                              ["quadrante", "message", "ingestion_ts", "source"])
    neo_text = _text_problems(approaches, "neo_objects",
                              ["neo_id", "nome", "data_aproximacao", "ingestion_ts", "source"])
    return pos.unionByName(pos_text).unionByName(neo_text).where(F.col("problem").isNotNull())


def magnitude_diameter_fit(approaches: DataFrame) -> DataFrame:
    """Least-squares line of log10 diameter on absolute magnitude, with its r²."""
    rows = approaches.where(F.col("magnitude").isNotNull() & (F.col("diametro_km_avg") > 0)) \
        .select(F.col("magnitude").cast("double").alias("x"),
                F.log10(F.col("diametro_km_avg").cast("double")).alias("y"))
    return rows.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.count(F.lit(1)).alias("rows_used"),
        F.regr_r2("y", "x").alias("r2"),
    )


# The same analyses in DuckDB SQL over the stored tables, for checking.

DISTANCE_BAND_COUNTS_SQL = """
SELECT strftime(data_referencia, '%Y-%m') AS mes_referencia,
       CASE WHEN distancia_km IS NULL THEN 'unknown'
            WHEN distancia_km < 384400 THEN '<1'
            WHEN distancia_km < 5 * 384400 THEN '1-5'
            WHEN distancia_km < 20 * 384400 THEN '5-20'
            ELSE '>=20' END AS band,
       coalesce(is_perigoso = 1, false) AS hazardous,
       count(*) AS approaches
FROM neo_objects GROUP BY 1, 2, 3
"""

OBJECT_APPROACH_SUMMARY_SQL = """
SELECT neo_id, count(*) AS approaches, min(data_referencia) AS first_date,
       max(data_referencia) AS last_date, min(distancia_km) AS min_distancia_km,
       max(velocidade_kms) AS max_velocidade_kms,
       coalesce(bool_or(is_perigoso = 1), false) AS ever_hazardous,
       CAST(count(DISTINCT nome) AS INTEGER) AS name_variants
FROM neo_objects GROUP BY neo_id
"""

MONTHLY_FASTEST_HAZARDS_SQL = """
SELECT mes_referencia, neo_id, data_referencia, velocidade_kms, rank_in_month
FROM (SELECT strftime(data_referencia, '%Y-%m') AS mes_referencia, neo_id, data_referencia,
             velocidade_kms,
             CAST(rank() OVER (PARTITION BY strftime(data_referencia, '%Y-%m')
                               ORDER BY velocidade_kms DESC) AS INTEGER) AS rank_in_month
      FROM neo_objects WHERE is_perigoso = 1 AND velocidade_kms IS NOT NULL) t
WHERE rank_in_month <= 3
"""

POSITION_FEED_GAPS_SQL = """
SELECT gap_start, gap_end, gap_end - gap_start AS gap_seconds
FROM (SELECT lag(timestamp_unix) OVER (ORDER BY timestamp_unix) AS gap_start,
             timestamp_unix AS gap_end
      FROM (SELECT DISTINCT timestamp_unix FROM iss_positions) d) t
WHERE gap_end - gap_start > 3600
"""

DAILY_POSITION_COVERAGE_SQL = """
SELECT CAST(timestamp_utc AS DATE) AS day, count(*) AS positions,
       CAST(count(DISTINCT hour(timestamp_utc)) AS INTEGER) AS hours_covered,
       min(timestamp_unix) AS first_ts, max(timestamp_unix) AS last_ts
FROM iss_positions GROUP BY 1
"""

QUADRANT_HOUR_ROLLUP_SQL = """
SELECT CASE GROUPING(quadrante, hora_utc) WHEN 0 THEN 'cell' WHEN 1 THEN 'quadrant'
            ELSE 'all' END AS level,
       quadrante, hora_utc, count(*) AS positions
FROM iss_positions GROUP BY ROLLUP (quadrante, hora_utc)
"""

STORED_TABLE_CHECKS_SQL = """
WITH p AS (
  SELECT *, CASE WHEN latitude >= 0 THEN 'N' ELSE 'S' END AS ns,
            CASE WHEN longitude >= 0 THEN 'E' ELSE 'W' END AS ew
  FROM iss_positions)
SELECT 'iss_positions' AS "table", id, 'hour_mismatch' AS problem FROM p
WHERE hora_utc IS NULL OR hora_utc <> hour(timestamp_utc)
UNION ALL
SELECT 'iss_positions', id, 'quadrant_mismatch' FROM p
WHERE quadrante IS NULL OR NOT coalesce(length(quadrante) = 2
      AND (substr(quadrante, 1, 1) = ns OR (latitude = 0 AND substr(quadrante, 1, 1) IN ('N', 'S')))
      AND (substr(quadrante, 2, 1) = ew OR (longitude = 0 AND substr(quadrante, 2, 1) IN ('E', 'W'))), false)
UNION ALL
SELECT 'iss_positions', id, 'time_mismatch' FROM p
WHERE NOT coalesce(timestamp_utc = make_timestamp(timestamp_unix * 1000000), false)
UNION ALL
SELECT 'iss_positions', id, 'nan_text' FROM p
WHERE 'nan' IN (quadrante, message, ingestion_ts, source)
UNION ALL
SELECT 'iss_positions', id, 'empty_text' FROM p
WHERE '' IN (quadrante, message, ingestion_ts, source)
UNION ALL
SELECT 'neo_objects', id, 'nan_text' FROM neo_objects
WHERE 'nan' IN (neo_id, nome, data_aproximacao, ingestion_ts, source)
UNION ALL
SELECT 'neo_objects', id, 'empty_text' FROM neo_objects
WHERE '' IN (neo_id, nome, data_aproximacao, ingestion_ts, source)
"""

MAGNITUDE_DIAMETER_FIT_SQL = """
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*) AS rows_used,
       regr_r2(y, x) AS r2
FROM (SELECT CAST(magnitude AS DOUBLE) AS x, log10(CAST(diametro_km_avg AS DOUBLE)) AS y
      FROM neo_objects WHERE magnitude IS NOT NULL AND diametro_km_avg > 0) t
"""

IMPLAUSIBLE_POSITION_JUMPS_SQL = """
WITH p AS (
  SELECT timestamp_unix, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon,
         lag(timestamp_unix) OVER (ORDER BY timestamp_unix) AS prev_ts,
         lag(CAST(latitude AS DOUBLE)) OVER (ORDER BY timestamp_unix) AS prev_lat,
         lag(CAST(longitude AS DOUBLE)) OVER (ORDER BY timestamp_unix) AS prev_lon
  FROM iss_positions),
d AS (
  SELECT timestamp_unix, prev_ts,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(lat) - radians(prev_lat)) / 2), 2)
           + cos(radians(prev_lat)) * cos(radians(lat))
             * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2)))) AS distance_km,
         timestamp_unix - prev_ts AS seconds
  FROM p WHERE prev_ts IS NOT NULL)
SELECT timestamp_unix, prev_ts AS prev_timestamp_unix, distance_km, seconds,
       distance_km / seconds AS speed_kms
FROM d WHERE distance_km / seconds > 8.5
"""

APPROACH_TIMES_SQL = r"""
WITH t AS (
  SELECT id, data_aproximacao, data_referencia, lower(trim(data_aproximacao)) AS x,
         regexp_extract(lower(trim(data_aproximacao)),
           '^([0-9]{4})-(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2})$',
           ['y', 'm', 'd', 'h', 'mi']) AS p
  FROM neo_objects),
a AS (
  SELECT id, data_aproximacao, data_referencia,
         CASE WHEN p.y <> '' THEN TRY_CAST(printf('%s-%02d-%02d %02d:%s:00', p.y,
                  list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], p.m),
                  CAST(p.d AS INTEGER), CAST(p.h AS INTEGER), p.mi) AS TIMESTAMP)
              WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_CAST(x AS DATE) AS TIMESTAMP)
         END AS approach_at
  FROM t)
SELECT id, data_aproximacao, approach_at,
       CASE WHEN approach_at IS NOT NULL THEN CAST(approach_at AS DATE) = data_referencia END AS same_day
FROM a
"""
