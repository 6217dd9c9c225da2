"""Cleaning of approach feed documents.

A feed document maps each date key to a list of objects. Every object entry becomes one row
carrying its place in the file (date position, list position) and its first listed approach,
even when a later approach is nearer. Entries missing the id, the miss distance or the speed
are incomplete and dropped; the rest are either rejected with a reason or typed. Among valid
entries the first arrival wins each (object id, date key): file name, path, map position,
list position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellarlake.constants import (
    APPROACH_TEXT_LIMITS, DIAMETER_TYPE, DISTANCE_TYPE, FEED_SOURCE, MAGNITUDE_TYPE, SPEED_TYPE,
)
from stellarlake.functions import is_number_text, lenient_double, stripped
from stellarlake.operators.dedup import first_wins, later_arrivals
from stellarlake.schemas import APPROACH_COLUMNS, APPROACH_KEY
from stellarlake.sources.landing import earliest_copy, feed_documents

ARRIVAL_ORDER = ["file_name", "file_path", "date_position", "list_position"]

REJECT_REASONS = ("bad_date_key", "bad_hazard_flag", "too_long", "overflow")

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Wide enough to hold any sensible diameter bound exactly.
_BOUND_TYPE = "decimal(30,18)"


def feed_files(landing: DataFrame) -> DataFrame:
    """One row per distinct feed file (its earliest landed copy) with the parsed document."""
    return earliest_copy(feed_documents(landing))


def feed_entries(files: DataFrame) -> DataFrame:
    """One row per object entry of every date list of well-formed documents, fields as text."""
    dates = files.where(~F.col("malformed")).select(
        "file_path", "file_name", "landed_at",
        F.col("doc._ingestion_ts").alias("ingestion_ts"),
        F.posexplode("doc.near_earth_objects").alias("date_position", "date_key", "objects"),
    )
    entries = dates.select(
        "file_path", "file_name", "landed_at", "ingestion_ts", "date_position", "date_key",
        F.posexplode("objects").alias("list_position", "obj"),
    )
    first = F.get(F.col("obj.close_approach_data"), 0)
    km = F.col("obj.estimated_diameter.kilometers")
    return entries.select(
        "file_path", "file_name", "landed_at", "date_position", "date_key", "list_position",
        F.col("obj.id").alias("neo_id"),
        F.col("obj.name").alias("name"),
        F.col("obj.absolute_magnitude_h").alias("magnitude"),
        F.col("obj.is_potentially_hazardous_asteroid").alias("hazard"),
        km["estimated_diameter_min"].alias("diameter_min"),
        km["estimated_diameter_max"].alias("diameter_max"),
        first["close_approach_date_full"].alias("approach_time"),
        first["relative_velocity"]["kilometers_per_second"].alias("speed"),
        first["miss_distance"]["kilometers"].alias("distance"),
        F.col("obj.close_approach_data").alias("approach_list"),
        "ingestion_ts",
    )


_TEXT_FIELDS = ("neo_id", "name", "magnitude", "hazard", "diameter_min", "diameter_max",
                "approach_time", "speed", "distance")


def unnest_feed(landing: DataFrame) -> DataFrame:
    """Entries of every distinct well-formed feed file with the raw field texts.

    JSON numbers and booleans appear as their literal text.
    """
    return feed_entries(feed_files(landing)).select(
        "file_path", "date_key", F.col("list_position").cast("int"),
        *_TEXT_FIELDS, "ingestion_ts")


def parse_feed_measures(landing: DataFrame) -> DataFrame:
    """The entries' measure texts as doubles under the lenient rule; NULL when they do not parse."""
    e = feed_entries(feed_files(landing))
    return e.select(
        "file_path", "date_key", F.col("list_position").cast("int"),
        *[lenient_double(c).alias(c) for c in
          ("distance", "speed", "magnitude", "diameter_min", "diameter_max")])


def _missing_list():
    parts = [F.when(F.col(src).isNull(), F.lit(name))
             for name, src in (("id", "neo_id"), ("distance", "distance"), ("speed", "speed"))]
    return F.concat_ws(",", *parts)


def validated_entries(entries: DataFrame) -> DataFrame:
    """Entries with completeness, reject reason and the values as the stored table types them.

    Each text is tested and converted once, in its own projection; the reason and the typed
    values then refer to those results.
    """
    measures = {"speed": SPEED_TYPE, "distance": DISTANCE_TYPE, "magnitude": MAGNITUDE_TYPE}
    checked = entries.withColumns({
        f"_{c}_ok": F.coalesce(is_number_text(c), F.lit(False))
        for c in ("speed", "distance", "magnitude", "diameter_min", "diameter_max")
    }).withColumns({
        **{f"_{c}": F.when(F.col(f"_{c}_ok"), stripped(c).try_cast(t)) for c, t in measures.items()},
        "_lo": F.when(F.col("_diameter_min_ok"), stripped("diameter_min").try_cast(_BOUND_TYPE)),
        "_hi": F.when(F.col("_diameter_max_ok"), stripped("diameter_max").try_cast(_BOUND_TYPE)),
        "_lo_zero": stripped("diameter_min").try_cast("double") == 0,
        "_hi_zero": stripped("diameter_max").try_cast("double") == 0,
        "_flag": F.lower(F.trim(F.col("hazard"))),
        "data_referencia": F.when(F.col("date_key").rlike(_DATE_PATTERN),
                                  F.try_to_date(F.col("date_key"), "yyyy-MM-dd")),
    })
    bounds_usable = F.col("_diameter_min_ok") & F.col("_diameter_max_ok") \
        & ~F.coalesce(F.col("_lo_zero"), F.lit(False)) & ~F.coalesce(F.col("_hi_zero"), F.lit(False))
    exact_mid = (F.col("_lo") + F.col("_hi")) * F.lit(0.5)
    incomplete = F.col("neo_id").isNull() | F.col("distance").isNull() | F.col("speed").isNull()
    df = checked.withColumns({
        "nome": F.col("name"),
        "data_aproximacao": F.coalesce(F.col("approach_time"), F.col("date_key")),
        "diametro_km_avg": F.when(bounds_usable, exact_mid.try_cast(DIAMETER_TYPE)),
        "_bounds_usable": bounds_usable,
        "velocidade_kms": F.col("_speed"),
        "distancia_km": F.col("_distance"),
        "magnitude_value": F.col("_magnitude"),
        "is_perigoso": F.when(F.col("_flag").isin("true", "1"), 1).otherwise(0),
        "incomplete": incomplete,
        "missing": F.when(incomplete, _missing_list()),
    })
    too_long = F.lit(False)
    for c, limit in APPROACH_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.octet_length(c) > limit, F.lit(False))
    overflow = F.lit(False)
    for c in measures:
        overflow = overflow | (F.col(f"_{c}_ok") & F.col(f"_{c}").isNull())
    overflow = overflow | (F.col("_bounds_usable") & F.col("diametro_km_avg").isNull())
    bad_flag = F.col("hazard").isNotNull() & ~F.coalesce(
        F.col("_flag").isin("true", "false", "1", "0"), F.lit(False))
    reason = (F.when(F.col("incomplete"), None)
              .when(F.col("data_referencia").isNull(), "bad_date_key")
              .when(bad_flag, "bad_hazard_flag")
              .when(too_long, "too_long")
              .when(overflow, "overflow"))
    helpers = [c for c in df.columns if c.startswith("_")]
    return df.withColumn("reason", reason).withColumn(
        "valid", ~F.col("incomplete") & F.col("reason").isNull()).drop(*helpers)


def valid_approaches(entries: DataFrame) -> DataFrame:
    """Valid entries before first-wins, typed as stored, with their arrival order."""
    return typed(validated_entries(entries))


def typed(validated: DataFrame) -> DataFrame:
    """The valid ones of validated entries, with the stored table's columns."""
    return validated.where("valid").select(
        *ARRIVAL_ORDER, "landed_at", "date_key", "neo_id", "nome", "data_referencia",
        "data_aproximacao", "diametro_km_avg", "velocidade_kms", "distancia_km", "is_perigoso",
        F.col("magnitude_value").alias("magnitude"), "ingestion_ts",
        F.lit(FEED_SOURCE).alias("source"))


def clean_approaches_from_valid(valid: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    values = [c for c in APPROACH_COLUMNS if c not in APPROACH_KEY]
    return first_wins(valid, APPROACH_KEY, order, values).select(*APPROACH_COLUMNS)


def clean_approaches(landing: DataFrame) -> DataFrame:
    """One typed, validated row per (object id, date key); the first arrival wins."""
    return clean_approaches_from_valid(valid_approaches(feed_entries(feed_files(landing))))


def incomplete_approaches(landing: DataFrame) -> DataFrame:
    """Entries missing the id, the first approach's distance or its speed, with what is missing."""
    return validated_entries(feed_entries(feed_files(landing))).where("incomplete").select(
        "file_path", "date_key", F.col("list_position").cast("int"), "missing")


def approach_rejects(landing: DataFrame) -> DataFrame:
    """Rejected entries of well-formed files, with their place in the file and the reason."""
    return rejected(validated_entries(feed_entries(feed_files(landing))))


def rejected(validated: DataFrame) -> DataFrame:
    """The rejected ones of validated entries, with their place in the file and the reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        "file_path", "date_key", F.col("list_position").cast("int"), "neo_id", "reason")


def approach_duplicates(landing: DataFrame) -> DataFrame:
    """Valid entries that lost first-wins to an earlier entry of the same object and date."""
    cmp = ["distancia_km", "velocidade_kms", "is_perigoso"]
    # Both sides of the winner join use exactly these columns, so they share one parse.
    valid = valid_approaches(feed_entries(feed_files(landing))).select(
        *ARRIVAL_ORDER, "date_key", *APPROACH_KEY, *cmp)
    losers = later_arrivals(valid, APPROACH_KEY, ARRIVAL_ORDER, cmp)
    same = F.lit(True)
    for c in cmp:
        same = same & F.col(c).eqNullSafe(F.col(f"winner_{c}"))
    return losers.select(
        "file_path", "date_key", F.col("list_position").cast("int"), "neo_id", "data_referencia",
        "winner_file_path", F.col("winner_list_position").cast("int"), same.alias("same_values"))


def scan_feed_snapshots(landing: DataFrame) -> DataFrame:
    """Every distinct feed file once: whether it parses and what the document holds."""
    files = feed_files(landing)
    ok = ~F.col("malformed")
    ec = F.col("doc.element_count")
    neo = F.col("doc.near_earth_objects")
    entries = F.aggregate(F.map_values(neo), F.lit(0).cast("bigint"),
                          lambda acc, xs: acc + F.coalesce(F.size(xs), F.lit(0)).cast("bigint"))
    return files.select(
        "file_path", "landed_at", "malformed",
        F.when(ok, F.when(ec.rlike(r"^\s*-?[0-9]+\s*$"), stripped(ec).try_cast("bigint")))
        .alias("element_count"),
        F.when(ok, F.coalesce(F.map_keys(neo), F.array().cast("array<string>"))).alias("date_keys"),
        F.when(ok, F.coalesce(entries, F.lit(0).cast("bigint"))).alias("entries"),
        F.when(ok, F.col("doc._ingestion_ts")).alias("ingestion_ts"),
        F.when(ok, F.col("doc._source")).alias("source"),
    )


# The same unnesting and cleaning in DuckDB SQL over ``approach_landing``, for checking. A
# document is swapped for ``{}`` unless it is a valid JSON object, since DuckDB's JSON functions
# fail on invalid text.

_DUCKDB_NUMBER = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"

FEED_ENTRIES_SQL = rf"""
WITH landed AS (
  SELECT file_path, landed_at, payload,
         row_number() OVER (PARTITION BY file_path ORDER BY landed_at, md5(payload)) AS copy_rank
  FROM approach_landing),
gated AS (
  SELECT file_path, landed_at, payload, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
         CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS j0
  FROM landed WHERE copy_rank = 1),
docs AS (
  SELECT *, NOT coalesce(json_type(j0) = 'OBJECT', false) AS malformed,
         CASE WHEN json_type(j0) = 'OBJECT' THEN j0 ELSE '{{}}' END AS j
  FROM gated),
dates AS (
  SELECT file_path, file_name, j, unnest(json_keys(j, '$.near_earth_objects')) AS date_key,
         generate_subscripts(json_keys(j, '$.near_earth_objects'), 1) - 1 AS date_position
  FROM docs WHERE NOT malformed AND json_type(j, '$.near_earth_objects') = 'OBJECT'),
lists AS (
  SELECT file_path, file_name, date_key, date_position,
         json_extract_string(j, '$._ingestion_ts') AS ingestion_ts,
         json_extract(j, '$.near_earth_objects."' || date_key || '"') AS lst
  FROM dates),
arrays AS (
  SELECT *, CAST(CASE WHEN json_type(lst) = 'ARRAY' THEN lst ELSE '[]' END AS JSON[]) AS objs
  FROM lists),
objects AS (
  SELECT file_path, file_name, date_key, date_position, ingestion_ts,
         unnest(objs) AS obj, generate_subscripts(objs, 1) - 1 AS list_position
  FROM arrays),
entries AS (
  SELECT file_path, file_name, date_key, date_position, list_position, ingestion_ts, obj,
         json_extract_string(obj, '$.id') AS neo_id,
         json_extract_string(obj, '$.name') AS name,
         json_extract_string(obj, '$.absolute_magnitude_h') AS magnitude_text,
         json_extract_string(obj, '$.is_potentially_hazardous_asteroid') AS hazard,
         json_extract_string(obj, '$.estimated_diameter.kilometers.estimated_diameter_min') AS dmin,
         json_extract_string(obj, '$.estimated_diameter.kilometers.estimated_diameter_max') AS dmax,
         json_extract_string(obj, '$.close_approach_data[0].close_approach_date_full') AS approach_time,
         json_extract_string(obj, '$.close_approach_data[0].relative_velocity.kilometers_per_second') AS speed,
         json_extract_string(obj, '$.close_approach_data[0].miss_distance.kilometers') AS distance
  FROM objects),
typed AS (
  SELECT *,
         neo_id IS NULL OR distance IS NULL OR speed IS NULL AS incomplete,
         CASE WHEN regexp_full_match(date_key, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(date_key AS DATE) END AS data_referencia,
         coalesce(approach_time, date_key) AS data_aproximacao,
         coalesce(regexp_full_match(dmin, {_DUCKDB_NUMBER}), false)
           AND coalesce(regexp_full_match(dmax, {_DUCKDB_NUMBER}), false)
           AND TRY_CAST(trim(dmin) AS DOUBLE) <> 0 AND TRY_CAST(trim(dmax) AS DOUBLE) <> 0 AS bounds_ok,
         coalesce(regexp_full_match(speed, {_DUCKDB_NUMBER}), false) AS speed_ok,
         coalesce(regexp_full_match(distance, {_DUCKDB_NUMBER}), false) AS distance_ok,
         coalesce(regexp_full_match(magnitude_text, {_DUCKDB_NUMBER}), false) AS magnitude_ok,
         lower(trim(hazard)) AS flag
  FROM entries),
measured AS (
  SELECT *,
         CASE WHEN bounds_ok THEN TRY_CAST((TRY_CAST(trim(dmin) AS DECIMAL(30,18))
                                           + TRY_CAST(trim(dmax) AS DECIMAL(30,18))) * 0.5
                                          AS DECIMAL(12,6)) END AS diametro_km_avg,
         CASE WHEN speed_ok THEN TRY_CAST(trim(speed) AS DECIMAL(12,6)) END AS velocidade_kms,
         CASE WHEN distance_ok THEN TRY_CAST(trim(distance) AS DECIMAL(20,3)) END AS distancia_km,
         CASE WHEN magnitude_ok THEN TRY_CAST(trim(magnitude_text) AS DECIMAL(8,3)) END AS magnitude,
         CASE WHEN flag IN ('true', '1') THEN 1 ELSE 0 END AS is_perigoso
  FROM typed),
checked AS (
  SELECT *,
         CASE WHEN incomplete THEN NULL
              WHEN data_referencia IS NULL THEN 'bad_date_key'
              WHEN hazard IS NOT NULL AND NOT coalesce(flag IN ('true', 'false', '1', '0'), false)
                THEN 'bad_hazard_flag'
              WHEN strlen(neo_id) > 20 OR coalesce(strlen(name) > 200, false)
                   OR strlen(data_aproximacao) > 50 OR coalesce(strlen(ingestion_ts) > 30, false)
                THEN 'too_long'
              WHEN (speed_ok AND velocidade_kms IS NULL) OR (distance_ok AND distancia_km IS NULL)
                   OR (magnitude_ok AND magnitude IS NULL) OR (bounds_ok AND diametro_km_avg IS NULL)
                THEN 'overflow'
         END AS reason
  FROM measured),
valid AS (
  SELECT *, row_number() OVER (PARTITION BY neo_id, data_referencia
                               ORDER BY file_name, file_path, date_position, list_position) AS arrival
  FROM checked WHERE NOT incomplete AND reason IS NULL)
"""

CLEAN_APPROACHES_SQL = FEED_ENTRIES_SQL + """
SELECT neo_id, name AS nome, data_referencia, data_aproximacao, diametro_km_avg, velocidade_kms,
       distancia_km, is_perigoso, magnitude, ingestion_ts, 'nasa_neows' AS source
FROM valid WHERE arrival = 1
"""

INCOMPLETE_APPROACHES_SQL = FEED_ENTRIES_SQL + """
SELECT file_path, date_key, CAST(list_position AS INTEGER) AS list_position,
       concat_ws(',', CASE WHEN neo_id IS NULL THEN 'id' END,
                 CASE WHEN distance IS NULL THEN 'distance' END,
                 CASE WHEN speed IS NULL THEN 'speed' END) AS missing
FROM checked WHERE incomplete
"""

APPROACH_REJECTS_SQL = FEED_ENTRIES_SQL + """
SELECT file_path, date_key, CAST(list_position AS INTEGER) AS list_position, neo_id, reason
FROM checked WHERE reason IS NOT NULL
"""

APPROACH_DUPLICATES_SQL = FEED_ENTRIES_SQL + """
SELECT v.file_path, v.date_key, CAST(v.list_position AS INTEGER) AS list_position, v.neo_id,
       v.data_referencia, w.file_path AS winner_file_path,
       CAST(w.list_position AS INTEGER) AS winner_list_position,
       (v.distancia_km IS NOT DISTINCT FROM w.distancia_km
        AND v.velocidade_kms IS NOT DISTINCT FROM w.velocidade_kms
        AND v.is_perigoso IS NOT DISTINCT FROM w.is_perigoso) AS same_values
FROM valid v JOIN valid w
  ON v.neo_id = w.neo_id AND v.data_referencia = w.data_referencia AND w.arrival = 1
WHERE v.arrival > 1
"""

PARSE_FEED_MEASURES_SQL = FEED_ENTRIES_SQL + """
SELECT file_path, date_key, CAST(list_position AS INTEGER) AS list_position,
       CASE WHEN distance_ok THEN TRY_CAST(trim(distance) AS DOUBLE) END AS distance,
       CASE WHEN speed_ok THEN TRY_CAST(trim(speed) AS DOUBLE) END AS speed,
       CASE WHEN magnitude_ok THEN TRY_CAST(trim(magnitude_text) AS DOUBLE) END AS magnitude,
       CASE WHEN coalesce(regexp_full_match(dmin, """ + _DUCKDB_NUMBER + """), false)
            THEN TRY_CAST(trim(dmin) AS DOUBLE) END AS diameter_min,
       CASE WHEN coalesce(regexp_full_match(dmax, """ + _DUCKDB_NUMBER + """), false)
            THEN TRY_CAST(trim(dmax) AS DOUBLE) END AS diameter_max
FROM typed
"""

ALREADY_STORED_APPROACHES_SQL = FEED_ENTRIES_SQL + """
SELECT v.neo_id, v.data_referencia, s.distancia_km AS stored_distancia_km,
       v.distancia_km AS landed_distancia_km, s.velocidade_kms AS stored_velocidade_kms,
       v.velocidade_kms AS landed_velocidade_kms,
       (v.distancia_km IS DISTINCT FROM s.distancia_km
        OR v.velocidade_kms IS DISTINCT FROM s.velocidade_kms) AS differs
FROM valid v JOIN neo_objects s ON s.neo_id = v.neo_id AND s.data_referencia = v.data_referencia
WHERE v.arrival = 1
"""

SCAN_FEED_SNAPSHOTS_SQL = FEED_ENTRIES_SQL + r"""
, counted AS (SELECT file_path, count(*) AS n FROM objects GROUP BY file_path)
SELECT d.file_path, d.landed_at, d.malformed,
       CASE WHEN NOT d.malformed
                 AND regexp_full_match(json_extract_string(d.j, '$.element_count'), '\s*-?[0-9]+\s*')
            THEN TRY_CAST(trim(json_extract_string(d.j, '$.element_count')) AS BIGINT) END
         AS element_count,
       CASE WHEN NOT d.malformed THEN coalesce(
            CASE WHEN json_type(d.j, '$.near_earth_objects') = 'OBJECT'
                 THEN json_keys(d.j, '$.near_earth_objects') END, []) END AS date_keys,
       CASE WHEN NOT d.malformed THEN coalesce(c.n, 0) END AS entries,
       CASE WHEN NOT d.malformed THEN json_extract_string(d.j, '$._ingestion_ts') END AS ingestion_ts,
       CASE WHEN NOT d.malformed THEN json_extract_string(d.j, '$._source') END AS source
FROM docs d LEFT JOIN counted c ON c.file_path = d.file_path
"""

ELEMENT_COUNT_MISMATCH_SQL = "SELECT file_path, element_count, entries, " \
    "entries - element_count AS difference FROM (" + SCAN_FEED_SNAPSHOTS_SQL + \
    ") s WHERE NOT malformed AND (element_count IS NULL OR element_count <> entries)"

NEAREST_LISTED_APPROACH_SQL = FEED_ENTRIES_SQL + rf"""
, listed AS (
  SELECT file_path, date_key, list_position,
         CAST(CASE WHEN json_type(obj, '$.close_approach_data') = 'ARRAY'
                   THEN json_extract(obj, '$.close_approach_data') ELSE '[]' END AS JSON[]) AS al
  FROM entries),
elements AS (
  SELECT file_path, date_key, list_position, unnest(al) AS a, generate_subscripts(al, 1) - 1 AS pos
  FROM listed),
parsed_elements AS (
  SELECT *, CASE WHEN regexp_full_match(json_extract_string(a, '$.miss_distance.kilometers'),
                                        {_DUCKDB_NUMBER})
                 THEN TRY_CAST(trim(json_extract_string(a, '$.miss_distance.kilometers')) AS DOUBLE)
            END AS km
  FROM elements),
best AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, date_key, list_position
                               ORDER BY km, pos) AS rk
  FROM parsed_elements WHERE km IS NOT NULL)
SELECT file_path, date_key, CAST(list_position AS INTEGER) AS list_position, km AS nearest_km,
       CAST(pos AS INTEGER) AS nearest_position,
       json_extract_string(a, '$.close_approach_date') AS nearest_date,
       json_extract_string(a, '$.orbiting_body') AS nearest_body, pos = 0 AS first_is_nearest
FROM best WHERE rk = 1
"""

UNNEST_FEED_SQL = FEED_ENTRIES_SQL + """
SELECT file_path, date_key, CAST(list_position AS INTEGER) AS list_position, neo_id, name,
       magnitude_text AS magnitude, hazard, dmin AS diameter_min, dmax AS diameter_max,
       approach_time, speed, distance, ingestion_ts
FROM entries
"""
