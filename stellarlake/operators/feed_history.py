"""Analyses over the whole feed history, before first-wins hides the later forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.functions import lenient_double, month_text
from stellarlake.operators import approaches as A

_DATE_KEY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valid_history(approach_landing: DataFrame) -> DataFrame:
    """Every valid entry of every distinct feed file, typed as stored, with its arrival order."""
    return A.valid_approaches(A.feed_entries(A.feed_files(approach_landing)))


def _order():
    return F.struct(*[F.col(c) for c in A.ARRIVAL_ORDER])


def forecast_revisions(approach_landing: DataFrame) -> DataFrame:
    """Per (object, date): how many versions the feed gave and how far they drifted."""
    v = valid_history(approach_landing)
    return v.groupBy("neo_id", "data_referencia").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("distancia_km", _order()).alias("first_distance_km"),
        F.max_by("distancia_km", _order()).alias("last_distance_km"),
        (F.max("distancia_km") - F.min("distancia_km")).cast("decimal(20,3)").alias("distance_range_km"),
        (F.max("velocidade_kms") - F.min("velocidade_kms")).cast("decimal(12,6)").alias("speed_range_kms"),
        (F.min("is_perigoso") != F.max("is_perigoso")).alias("hazard_changed"),
    )


def hazard_flag_changes(approach_landing: DataFrame) -> DataFrame:
    """Objects called hazardous in some valid entries and not in others."""
    v = valid_history(approach_landing)
    g = v.groupBy("neo_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("is_perigoso") == 1).alias("hazardous_entries"),
        F.count_if(F.col("is_perigoso") == 0).alias("safe_entries"),
    )
    return g.where((F.col("hazardous_entries") > 0) & (F.col("safe_entries") > 0))


CATALOG_SCHEMA = ("neo_id string, nome string, magnitude decimal(8,3), diametro_km_avg decimal(12,6), "
                  "is_perigoso int, first_listed date, last_listed date, fetches bigint")


def object_records(valid: DataFrame) -> DataFrame:
    """What valid entries say about each object, in a form that merges with that of other files."""
    last = F.struct(_order().alias("arrival"), F.struct("nome", "magnitude", "diametro_km_avg", "is_perigoso").alias("row"))
    return valid.groupBy("neo_id").agg(
        F.max(last).alias("last"), F.min("data_referencia").alias("first_listed"),
        F.max("data_referencia").alias("last_listed"), F.count_distinct("file_path").alias("fetches"))


def merged_records(records: DataFrame) -> DataFrame:
    """One record per object from records of different files, in any order."""
    return records.groupBy("neo_id").agg(
        F.max("last").alias("last"), F.min("first_listed").alias("first_listed"),
        F.max("last_listed").alias("last_listed"), F.sum("fetches").alias("fetches"))


def catalog(records: DataFrame) -> DataFrame:
    """Records as the catalog shows them."""
    return records.select("neo_id", "last.row.*", "first_listed", "last_listed", "fetches")


def object_catalog(approach_landing: DataFrame) -> DataFrame:
    """One current record per object: the last entry's attributes and its listing span."""
    return catalog(object_records(valid_history(approach_landing)))


def approx_distinct_objects_monthly(approach_landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct object ids listed per month of the date key (HyperLogLog++)."""
    e = A.feed_entries(A.feed_files(approach_landing))
    day = F.when(F.col("date_key").rlike(_DATE_KEY), F.try_to_date(F.col("date_key"), "yyyy-MM-dd"))
    rows = e.where(F.col("neo_id").isNotNull()).select("neo_id", day.alias("day")) \
        .where(F.col("day").isNotNull())
    return rows.groupBy(month_text("day").alias("mes_referencia")).agg(
        F.approx_count_distinct("neo_id", rsd).alias("distinct_objects"))


def approx_distance_quantiles_monthly(approach_landing: DataFrame,
                                      accuracy: int = 20000) -> DataFrame:
    """Approximate median and 90th percentile of forecast miss distances per month."""
    v = valid_history(approach_landing).where(F.col("distancia_km").isNotNull()) \
        .select(month_text("data_referencia").alias("mes_referencia"),
                F.col("distancia_km").cast("double").alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return v.groupBy("mes_referencia").agg(F.count(F.lit(1)).alias("entries"), q.alias("_q")) \
        .select("mes_referencia", "entries", F.col("_q")[0].alias("median_km"),
                F.col("_q")[1].alias("p90_km"))


def nearest_listed_approach(approach_landing: DataFrame) -> DataFrame:
    """For each entry, the nearest of all its listed approaches and whether it is the first.

    The approach list of one entry is short, so the search runs on the array inside the row.
    """
    e = A.feed_entries(A.feed_files(approach_landing))
    tagged = F.transform(
        F.coalesce(F.col("approach_list"), F.array().cast(
            "array<struct<close_approach_date:string,close_approach_date_full:string,"
            "orbiting_body:string,relative_velocity:struct<kilometers_per_second:string>,"
            "miss_distance:struct<kilometers:string>>>")),
        lambda a, i: F.struct(lenient_double(a["miss_distance"]["kilometers"]).alias("km"),
                              i.alias("pos"), a["close_approach_date"].alias("date"),
                              a["orbiting_body"].alias("body")))
    best = F.array_min(F.filter(tagged, lambda t: t["km"].isNotNull()))
    return e.select("file_path", "date_key", F.col("list_position").cast("int"), best.alias("_b")) \
        .where(F.col("_b").isNotNull()).select(
            "file_path", "date_key", "list_position",
            F.col("_b.km").alias("nearest_km"), F.col("_b.pos").cast("int").alias("nearest_position"),
            F.col("_b.date").alias("nearest_date"), F.col("_b.body").alias("nearest_body"),
            (F.col("_b.pos") == 0).alias("first_is_nearest"))


def name_key(name):
    """Blank runs made one blank, ends trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def connected_components(spark: SparkSession, edges: DataFrame, node: str, link: str) -> DataFrame:
    """Smallest ``node`` reachable from every node through shared ``link`` values.

    Label propagation: each round, every link takes the smallest label among its nodes and
    every node the smallest label among its links. Each round is checkpointed to cut lineage;
    rounds continue until no label changes.
    """
    edges = edges.select(node, link).distinct().checkpoint(eager=True)
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint(eager=True)
    while True:
        link_label = edges.join(labels, node).groupBy(link).agg(F.min("label").alias("label"))
        proposed = edges.join(link_label, link).groupBy(node).agg(F.min("label").alias("_p"))
        updated = labels.join(proposed, node, "left").select(
            node, F.least(F.col("label"), F.coalesce(F.col("_p"), F.col("label"))).alias("label"),
            (F.coalesce(F.col("_p"), F.col("label")) < F.col("label")).alias("_changed")
        ).checkpoint(eager=True)
        if updated.where("_changed").isEmpty():
            return updated.select(node, "label")
        labels = updated.select(node, "label")


def object_alias_groups(spark: SparkSession, approach_landing: DataFrame) -> DataFrame:
    """Object ids linked, transitively, by sharing a normalised name."""
    e = A.feed_entries(A.feed_files(approach_landing)).where(
        F.col("neo_id").isNotNull() & F.col("name").isNotNull())
    ids = e.select("neo_id").distinct()
    edges = e.select("neo_id", name_key(F.col("name")).alias("key")).where(F.col("key") != "")
    labels = connected_components(spark, edges, "neo_id", "key")
    all_ids = ids.join(labels, "neo_id", "left").select(
        "neo_id", F.coalesce(F.col("label"), F.col("neo_id")).alias("group_id"))
    sizes = all_ids.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return all_ids.join(sizes, "group_id").select("neo_id", "group_id", "group_size")


# The same histories in DuckDB SQL over ``approach_landing``, for checking.

FORECAST_REVISIONS_SQL = A.FEED_ENTRIES_SQL + """
SELECT neo_id, data_referencia, count(*) AS versions,
       arg_min(distancia_km, arrival) AS first_distance_km,
       arg_max(distancia_km, arrival) AS last_distance_km,
       CAST(max(distancia_km) - min(distancia_km) AS DECIMAL(20,3)) AS distance_range_km,
       CAST(max(velocidade_kms) - min(velocidade_kms) AS DECIMAL(12,6)) AS speed_range_kms,
       min(is_perigoso) <> max(is_perigoso) AS hazard_changed
FROM valid GROUP BY neo_id, data_referencia
"""

HAZARD_FLAG_CHANGES_SQL = A.FEED_ENTRIES_SQL + """
SELECT neo_id, count(*) AS entries, count(*) FILTER (WHERE is_perigoso = 1) AS hazardous_entries,
       count(*) FILTER (WHERE is_perigoso = 0) AS safe_entries
FROM valid GROUP BY neo_id
HAVING count(*) FILTER (WHERE is_perigoso = 1) > 0 AND count(*) FILTER (WHERE is_perigoso = 0) > 0
"""

OBJECT_CATALOG_SQL = A.FEED_ENTRIES_SQL + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY neo_id
                               ORDER BY file_name DESC, file_path DESC, date_position DESC,
                                        list_position DESC) AS from_last
  FROM valid)
SELECT neo_id,
       max(CASE WHEN from_last = 1 THEN name END) AS nome,
       max(CASE WHEN from_last = 1 THEN magnitude END) AS magnitude,
       max(CASE WHEN from_last = 1 THEN diametro_km_avg END) AS diametro_km_avg,
       max(CASE WHEN from_last = 1 THEN is_perigoso END) AS is_perigoso,
       min(data_referencia) AS first_listed, max(data_referencia) AS last_listed,
       count(DISTINCT file_path) AS fetches
FROM ordered GROUP BY neo_id
"""


def object_signature_changes(approach_landing: DataFrame) -> DataFrame:
    """Objects whose magnitude or diameter differs between valid feed entries.

    An object's size estimates should be stable from one fetch to the next; a change means the
    upstream catalogue was revised, which the first-wins load hides. Counts are over non-NULL
    values; first and last follow arrival order.
    """
    v = valid_history(approach_landing)
    g = v.groupBy("neo_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("magnitude").alias("magnitudes"),
        F.count_distinct("diametro_km_avg").alias("diameters"),
        F.min_by("magnitude", _order()).alias("first_magnitude"),
        F.max_by("magnitude", _order()).alias("last_magnitude"),
    )
    return g.where((F.col("magnitudes") > 1) | (F.col("diameters") > 1))


OBJECT_SIGNATURE_CHANGES_SQL = A.FEED_ENTRIES_SQL + """
SELECT neo_id, count(*) AS entries, count(DISTINCT magnitude) AS magnitudes,
       count(DISTINCT diametro_km_avg) AS diameters,
       arg_min(magnitude, arrival_order) AS first_magnitude,
       arg_max(magnitude, arrival_order) AS last_magnitude
FROM (SELECT *, row_number() OVER (PARTITION BY neo_id
                                   ORDER BY file_name, file_path, date_position, list_position)
                AS arrival_order
      FROM valid) t
GROUP BY neo_id
HAVING count(DISTINCT magnitude) > 1 OR count(DISTINCT diametro_km_avg) > 1
"""
