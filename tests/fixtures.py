"""Hand-made landed documents for the tests. All values are invented."""

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from stellarlake.schemas import APPROACHES_TABLE, LANDING_SCHEMA, POSITIONS_TABLE

BASE = dt.datetime(2026, 6, 1, 0, 0, 0)


def landing(spark: SparkSession, rows) -> DataFrame:
    """A landing table from (file_path, landed_at, payload) tuples."""
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def position_doc(ts, lat=None, lon=None, message="success", ingestion="2026-06-01T00:00:01.250000",
                 source="open_notify_iss", position=True, indent=2, **extra):
    doc = {"message": message}
    if position is True:
        pos = {}
        if lat is not ...:
            pos["latitude"] = lat
        if lon is not ...:
            pos["longitude"] = lon
        doc["iss_position"] = pos
    elif position is None:
        doc["iss_position"] = None
    if ts is not ...:
        doc["timestamp"] = ts
    doc["_ingestion_ts"] = ingestion
    if source is not ...:
        doc["_source"] = source
    doc.update(extra)
    return json.dumps(doc, indent=indent)


def position_file(i: int, second: int = 0) -> str:
    stamp = BASE + dt.timedelta(minutes=i, seconds=second)
    return f"iss/c000/2026/06/01/iss_raw_{stamp:%Y%m%d_%H%M%S}.json"


def golden_positions(spark: SparkSession) -> DataFrame:
    """Eight files, five kept: see the expected reports in the golden tests."""
    docs = [
        position_doc(1780272000, "10.0000", "20.0000"),
        position_doc(1780273800, "-10.0001", "-20.0001"),
        position_doc(1780275600, "0.0000", "-0.0000"),
        position_doc(1780275600, "5.0000", "5.0000"),
        position_doc(1780279200, None, "1.0000"),
        position_doc(1780279200, "51.5000", "-0.1000"),
        position_doc(1780358399, "-33.9000", "151.2000"),
        position_doc(1780282800, position=False),
    ]
    return landing(spark, [(position_file(i), BASE + dt.timedelta(hours=1, minutes=i), d)
                           for i, d in enumerate(docs)])


def feed_object(oid, km=None, kms=None, dmin=None, dmax=None, hazardous=..., magnitude=...,
                name=..., approaches=None, full=...):
    obj = {"id": oid, "name": f"Object {oid}" if name is ... else name}
    if magnitude is not ...:
        obj["absolute_magnitude_h"] = magnitude
    if dmin is not None or dmax is not None:
        obj["estimated_diameter"] = {"kilometers": {"estimated_diameter_min": dmin,
                                                    "estimated_diameter_max": dmax}}
    if hazardous is not ...:
        obj["is_potentially_hazardous_asteroid"] = hazardous
    if approaches is not None:
        obj["close_approach_data"] = approaches
    elif km is not None or kms is not None:
        a = {"relative_velocity": {"kilometers_per_second": kms},
             "miss_distance": {"kilometers": km}}
        if full is not ...:
            a["close_approach_date_full"] = full
        obj["close_approach_data"] = [a]
    return obj


def feed_doc(dates: dict, ingestion="2026-06-30T00:00:02.000000", element_count=None, **extra):
    doc = {"links": {"self": "https://feed.example.invalid/feed?start_date=2026-06-30&api_key=DEMO"},
           "element_count": element_count if element_count is not None
           else sum(len(v) for v in dates.values()),
           "near_earth_objects": dates, "_ingestion_ts": ingestion, "_source": "nasa_neows"}
    doc.update(extra)
    return json.dumps(doc)


def feed_file(i: int) -> str:
    stamp = dt.datetime(2026, 6, 30, 0, 0, 2) + dt.timedelta(days=i)
    return f"neo/c000/2026/06/30/neo_raw_{stamp:%Y%m%d_%H%M%S}.json"


def golden_approaches(spark: SparkSession) -> DataFrame:
    """Two files, eight entries, six rows kept."""
    f1 = feed_doc({
        "2026-06-30": [
            feed_object("1001", "384400.0004", "10.0004", 0.1, 0.3, True, 20.125),
            feed_object("1002", "768800.5", "10.0001", 0, 0.2, True, 21),
            feed_object("1003", "100000.4996", "5.5", 0.01, 0.02),
            feed_object("1004", dmin=0.05, dmax=0.15, hazardous=False, magnitude=24),
        ],
        "2026-07-01": [
            feed_object("1001", "1922000", "25", 0.1, 0.3, True, 20.125),
            feed_object("1005", "3844000", "25", 1, 2, True, 17.5),
        ],
    })
    f2 = feed_doc({
        "2026-06-30": [
            feed_object("1001", "1", "99", 0.1, 0.3, True, 20.125),
            feed_object("1004", "500000", "7", 0.05, 0.15, False, 24),
        ],
    }, ingestion="2026-07-01T00:00:02.000000")
    t = dt.datetime(2026, 7, 1, 0, 0, 0)
    return landing(spark, [(feed_file(0), t, f1), (feed_file(1), t + dt.timedelta(days=1), f2)])


def empty_positions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], POSITIONS_TABLE)


def empty_approaches(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], APPROACHES_TABLE)
