"""Forecasts of approaches as later feed documents revise them.

The stored table keeps the first forecast of each object and date. These views read all valid feed
entries, in the order in which they arrived.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellarlake.constants import LUNAR_DISTANCE_KM
from stellarlake.functions import iso_utc_date, iso_utc_date_sql
from stellarlake.operators import approaches as A
from stellarlake.schemas import APPROACH_KEY
from stellarlake.sources.landing import earliest_copy, envelope_documents


def _dated_forecasts(landing: DataFrame) -> DataFrame:
    """Valid entries of dated documents, with the UTC date of their document."""
    return A.valid_approaches(A.feed_entries(A.feed_files(landing))) \
        .withColumn("forecast_date", iso_utc_date("ingestion_ts")).where("forecast_date IS NOT NULL")


def _last(*columns: str):
    """Struct of ``columns`` in the entry that arrived last."""
    return F.max(F.struct(*A.ARRIVAL_ORDER, *columns))


def approach_distance_drift(landing: DataFrame) -> DataFrame:
    """Per object, date and days before the approach: the forecast distance and how far it is from the last."""
    days = F.date_diff("data_referencia", "forecast_date").alias("days_before")
    daily = _dated_forecasts(landing).where("distancia_km IS NOT NULL").groupBy(*APPROACH_KEY, days).agg(
        F.count(F.lit(1)).alias("forecasts"), _last("distancia_km")["distancia_km"].alias("distancia_km"))
    latest = F.first("distancia_km").over(Window.partitionBy(*APPROACH_KEY).orderBy("days_before"))
    return daily.withColumn("drift_km", F.col("distancia_km") - latest)


def hazard_watchlist(landing: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Hazardous approaches on or after ``as_of`` by the forecasts known then, nearest first.

    ``as_of`` is the date of the newest document unless given.
    """
    if as_of is None:
        files = earliest_copy(envelope_documents(landing)).where(~F.col("malformed"))
        today = files.agg(F.max(iso_utc_date("ingestion_ts"))).scalar()
    else:
        today = F.lit(as_of)
    values = ["nome", "data_aproximacao", "distancia_km", "velocidade_kms", "diametro_km_avg", "is_perigoso"]
    known = _dated_forecasts(landing).where(F.col("forecast_date") <= today)
    latest = known.where(F.col("data_referencia") >= today).groupBy(*APPROACH_KEY).agg(_last(*values).alias("last"))
    return latest.where("last.is_perigoso = 1").select(
        "neo_id", "last.nome", "data_referencia", "last.data_aproximacao",
        F.date_diff("data_referencia", today).alias("days_ahead"), "last.distancia_km",
        F.round(F.col("last.distancia_km") / F.lit(LUNAR_DISTANCE_KM), 4).cast("decimal(18,4)")
        .alias("distancia_lunar"), "last.velocidade_kms", "last.diametro_km_avg",
    ).orderBy(F.col("distancia_km").asc_nulls_last(), "neo_id", "data_referencia")


# The same in DuckDB SQL over ``approach_landing``, for checking.

_DATED_FORECASTS_SQL = A.FEED_ENTRIES_SQL + """
, dated AS (SELECT *, """ + iso_utc_date_sql("trim(ingestion_ts)") + """ AS day FROM valid)
"""

APPROACH_DISTANCE_DRIFT_SQL = _DATED_FORECASTS_SQL + """
, daily AS (
  SELECT neo_id, data_referencia, CAST(data_referencia - day AS INTEGER) AS days_before,
         count(*) AS forecasts, max_by(distancia_km, arrival) AS distancia_km
  FROM dated WHERE day IS NOT NULL AND distancia_km IS NOT NULL GROUP BY ALL)
SELECT *, distancia_km - first(distancia_km) OVER (
         PARTITION BY neo_id, data_referencia ORDER BY days_before) AS drift_km
FROM daily
"""

HAZARD_WATCHLIST_SQL = _DATED_FORECASTS_SQL + """
, today AS (
  SELECT max(""" + iso_utc_date_sql("trim(json_extract_string(j, '$._ingestion_ts'))") + """) AS as_of
  FROM docs WHERE NOT malformed),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY neo_id, data_referencia ORDER BY arrival DESC) AS age
  FROM dated, today WHERE day <= as_of)
SELECT neo_id, name AS nome, data_referencia, data_aproximacao,
       CAST(data_referencia - as_of AS INTEGER) AS days_ahead, distancia_km,
       CAST(round(CAST(distancia_km AS DECIMAL(38,12)) / 384400, 4) AS DECIMAL(18,4)) AS distancia_lunar,
       velocidade_kms, diametro_km_avg
FROM latest WHERE age = 1 AND is_perigoso = 1 AND data_referencia >= as_of
"""
