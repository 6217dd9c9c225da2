"""The five fixed reports over the stored tables.

Measures are rounded half away from zero only at the end, from exact decimal sums and the
stored values, so ordering, ranking and cut-offs see the unrounded numbers. NULL sorts after
every value in ascending order and, for the speed ranking, above every value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellarlake.constants import LUNAR_DISTANCE_KM
from stellarlake.functions import day_text, hazard_label, month_text
from stellarlake.operators.ranking import global_rank_desc_nulls_first


def exact_mean(c: str) -> Column:
    """Sum divided by count of the non-NULL values, in decimal arithmetic."""
    return F.sum(c) / F.count(c)


def rounded(c: Column, places: int, type_name: str) -> Column:
    return F.round(c, places).cast(type_name)


def hourly_profile(positions: DataFrame) -> DataFrame:
    """Positions per UTC hour of day: count and mean coordinates; NULL hours form one group."""
    return positions.groupBy("hora_utc").agg(
        F.count(F.lit(1)).alias("total_registros"),
        rounded(exact_mean("latitude"), 4, "decimal(10,4)").alias("lat_media"),
        rounded(exact_mean("longitude"), 4, "decimal(10,4)").alias("lon_media"),
    ).orderBy(F.col("hora_utc").asc_nulls_last())


def nearest_approaches(approaches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` approaches with the smallest miss distance, NULL distances last."""
    top = approaches.orderBy(
        F.col("distancia_km").asc_nulls_last(), F.col("neo_id").asc_nulls_last(),
        F.col("data_referencia").asc_nulls_last()).limit(k)
    return top.select(
        "neo_id", "nome",
        rounded(F.col("distancia_km"), 0, "decimal(18,0)").alias("distancia_km"),
        rounded(F.col("velocidade_kms"), 3, "decimal(10,3)").alias("velocidade_kms"),
        rounded(F.col("diametro_km_avg") * 1000, 1, "decimal(16,1)").alias("diametro_metros"),
        hazard_label("is_perigoso").alias("potencialmente_perigoso"),
        day_text("data_referencia").alias("data_referencia"),
    )


def monthly_distance(approaches: DataFrame) -> DataFrame:
    """Approaches per month of the feed date: count and mean, minimum and maximum distance."""
    return approaches.groupBy(month_text("data_referencia").alias("mes_referencia")).agg(
        F.count(F.lit(1)).alias("total_neos"),
        rounded(exact_mean("distancia_km"), 0, "decimal(18,0)").alias("distancia_media_km"),
        rounded(F.min("distancia_km"), 0, "decimal(18,0)").alias("distancia_minima_km"),
        rounded(F.max("distancia_km"), 0, "decimal(18,0)").alias("distancia_maxima_km"),
    ).orderBy(F.col("mes_referencia").asc_nulls_last())


def quadrant_extents(positions: DataFrame) -> DataFrame:
    """Positions per stored quadrant: count and bounding box."""
    return positions.groupBy("quadrante").agg(
        F.count(F.lit(1)).alias("total_registros"),
        rounded(F.min("latitude"), 4, "decimal(10,4)").alias("lat_minima"),
        rounded(F.max("latitude"), 4, "decimal(10,4)").alias("lat_maxima"),
        rounded(F.min("longitude"), 4, "decimal(10,4)").alias("lon_minima"),
        rounded(F.max("longitude"), 4, "decimal(10,4)").alias("lon_maxima"),
    ).orderBy(F.col("total_registros").desc(), F.col("quadrante").asc_nulls_last())


def hazardous(approaches: DataFrame) -> DataFrame:
    """Approaches flagged potentially hazardous (flag 1; 0 and NULL excluded)."""
    return approaches.where(F.col("is_perigoso") == 1)


def hazard_speed_ranking(approaches: DataFrame, buckets: int = 64) -> DataFrame:
    """Hazardous approaches ranked by speed, fastest first, NULL speed ranking first."""
    ranked = global_rank_desc_nulls_first(
        hazardous(approaches), "velocidade_kms", "ranking_velocidade", buckets)
    return ranked.orderBy(
        F.col("velocidade_kms").desc_nulls_first(), F.col("neo_id").asc_nulls_last(),
        F.col("data_referencia").asc_nulls_last(),
    ).select(
        "neo_id", "nome",
        rounded(F.col("velocidade_kms"), 3, "decimal(10,3)").alias("velocidade_kms"),
        rounded(F.col("distancia_km") / F.lit(LUNAR_DISTANCE_KM), 4, "decimal(18,4)")
        .alias("distancia_em_distancias_lunares"),
        rounded(F.col("diametro_km_avg") * 1000, 1, "decimal(16,1)").alias("diametro_metros"),
        rounded(F.col("magnitude"), 2, "decimal(8,2)").alias("magnitude"),
        day_text("data_referencia").alias("data_referencia"),
        "ranking_velocidade",
    )


# The same reports in DuckDB SQL over the stored tables, for checking. Means are rounded from
# exact integer sums (DuckDB divides decimals in floating point).

HOURLY_PROFILE_SQL = """
SELECT hora_utc, n AS total_registros,
       CAST(CAST(sign(sl) * ((abs(sl) * 2 + nl * 100) // (nl * 200)) AS DECIMAL(38,0))
            * 0.0001 AS DECIMAL(10,4)) AS lat_media,
       CAST(CAST(sign(so) * ((abs(so) * 2 + no * 100) // (no * 200)) AS DECIMAL(38,0))
            * 0.0001 AS DECIMAL(10,4)) AS lon_media
FROM (SELECT hora_utc, count(*) AS n,
             sum(CAST(latitude * 1000000 AS HUGEINT)) AS sl, count(latitude) AS nl,
             sum(CAST(longitude * 1000000 AS HUGEINT)) AS so, count(longitude) AS no
      FROM iss_positions GROUP BY hora_utc) t
ORDER BY hora_utc NULLS LAST
"""

NEAREST_APPROACHES_SQL = """
SELECT neo_id, nome,
       CAST(round(distancia_km, 0) AS DECIMAL(18,0)) AS distancia_km,
       CAST(round(velocidade_kms, 3) AS DECIMAL(10,3)) AS velocidade_kms,
       CAST(round(diametro_km_avg * 1000, 1) AS DECIMAL(16,1)) AS diametro_metros,
       CASE WHEN is_perigoso = 1 THEN 'SIM' ELSE 'NÃO' END AS potencialmente_perigoso,
       strftime(data_referencia, '%Y-%m-%d') AS data_referencia
FROM (SELECT * FROM neo_objects
      ORDER BY distancia_km ASC NULLS LAST, neo_id ASC NULLS LAST, data_referencia ASC NULLS LAST
      LIMIT 10) t
ORDER BY t.distancia_km ASC NULLS LAST, t.neo_id ASC NULLS LAST, t.data_referencia ASC NULLS LAST
"""

MONTHLY_DISTANCE_SQL = """
SELECT mes_referencia, n AS total_neos,
       CASE WHEN nd > 0 THEN CAST(sign(sd) * ((abs(sd) * 2 + nd * 1000) // (nd * 2000))
                                  AS DECIMAL(18,0)) END AS distancia_media_km,
       CAST(round(lo, 0) AS DECIMAL(18,0)) AS distancia_minima_km,
       CAST(round(hi, 0) AS DECIMAL(18,0)) AS distancia_maxima_km
FROM (SELECT strftime(data_referencia, '%Y-%m') AS mes_referencia, count(*) AS n,
             sum(CAST(distancia_km * 1000 AS HUGEINT)) AS sd, count(distancia_km) AS nd,
             min(distancia_km) AS lo, max(distancia_km) AS hi
      FROM neo_objects GROUP BY 1) t
ORDER BY mes_referencia NULLS LAST
"""

QUADRANT_EXTENTS_SQL = """
SELECT quadrante, count(*) AS total_registros,
       CAST(round(min(latitude), 4) AS DECIMAL(10,4)) AS lat_minima,
       CAST(round(max(latitude), 4) AS DECIMAL(10,4)) AS lat_maxima,
       CAST(round(min(longitude), 4) AS DECIMAL(10,4)) AS lon_minima,
       CAST(round(max(longitude), 4) AS DECIMAL(10,4)) AS lon_maxima
FROM iss_positions GROUP BY quadrante
ORDER BY total_registros DESC, quadrante ASC NULLS LAST
"""

HAZARD_SPEED_RANKING_SQL = """
SELECT neo_id, nome,
       CAST(round(velocidade_kms, 3) AS DECIMAL(10,3)) AS velocidade_kms,
       CASE WHEN distancia_km IS NOT NULL THEN CAST(CAST(
           sign(CAST(distancia_km * 1000 AS HUGEINT))
           * ((abs(CAST(distancia_km * 1000 AS HUGEINT)) * 2 + 38440) // 76880)
           AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) END AS distancia_em_distancias_lunares,
       CAST(round(diametro_km_avg * 1000, 1) AS DECIMAL(16,1)) AS diametro_metros,
       CAST(round(magnitude, 2) AS DECIMAL(8,2)) AS magnitude,
       strftime(data_referencia, '%Y-%m-%d') AS data_referencia,
       CAST(rank() OVER (ORDER BY velocidade_kms DESC NULLS FIRST) AS INTEGER) AS ranking_velocidade
FROM neo_objects WHERE is_perigoso = 1
ORDER BY neo_objects.velocidade_kms DESC NULLS FIRST, neo_id ASC NULLS LAST,
         neo_objects.data_referencia ASC NULLS LAST
"""

HAZARDOUS_SQL = "SELECT * FROM neo_objects WHERE is_perigoso = 1"
