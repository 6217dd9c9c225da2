"""Literals, syntax and times of landed documents, and forecasts (all values are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from stellarlake.operators import approaches as A
from stellarlake.operators import forecasts
from stellarlake.operators import positions as P
from stellarlake.operators import stored
from tests.fixtures import (
    BASE, empty_positions, feed_doc, feed_file, feed_object, golden_approaches, golden_positions, landing,
    position_file,
)

FINE = '{"timestamp": %s, "iss_position": {"latitude": %s, "longitude": "4.5E1"}}'


def test_numbers_keep_their_literals(spark):
    docs = landing(spark, [(position_file(0), BASE, FINE % ("1780272005.9999999999", "12.50")),
                           (position_file(1), BASE, FINE % ("5", "1e1"))])
    rows = P.scan_position_snapshots(docs).orderBy("file_name").collect()
    assert [(r.timestamp, r.latitude, r.longitude) for r in rows] == [
        ("1780272005.9999999999", "12.50", "4.5E1"), ("5", "1e1", "4.5E1")]
    assert {r.timestamp_unix for r in P.clean_positions(docs).collect()} == {1780272005, 5}


@pytest.mark.parametrize("view", [P.scan_position_snapshots, A.scan_feed_snapshots])
def test_only_single_json_objects_are_well_formed(spark, view):
    fine = ["{}", ' {"timestamp": 1}\n', '{"iss_position": "text", "near_earth_objects": 5}', '{"iss_position": [1]}',
            '{"near_earth_objects": {"2026-06-01": "text"}}', '{"near_earth_objects": {"a": [5, {"close_approach_data": 5}]}}']
    broken = ["", "null", "[1]", "[{}]", '"x"', "{} trailing", "{}{}", "{},{}", "{}}", "{}]", "{}]}", '{}, "x": 1',
              '{"timestamp": NaN}', '{"other": NaN}', '{"timestamp": 07}', '{"timestamp": 1', "{'timestamp': 1}"]
    docs = landing(spark, [(position_file(i), BASE, p) for i, p in enumerate(fine + broken)])
    flags = [r.malformed for r in view(docs).orderBy("file_path").collect()]
    assert flags == [False] * len(fine) + [True] * len(broken)


def test_rollup_of_an_empty_table_has_its_total(spark):
    assert [tuple(r) for r in stored.quadrant_hour_rollup(empty_positions(spark)).collect()] == [("all", None, None, 0)]


def _forecasts(spark):
    def doc(day, km, hazardous, other="5"):
        return feed_doc({"2026-07-05": [feed_object("1", km, "10", hazardous=hazardous)],
                         "2026-07-02": [feed_object("2", other, "10", hazardous=True)]},
                        ingestion=f"2026-07-0{day}T10:00:00")
    docs = [doc(1, "1000", False), doc(2, "1100", False), doc(2, "1200.5", True), doc(4, "384400", True)]
    return landing(spark, [(feed_file(i), BASE, d) for i, d in enumerate(docs)])


def test_distance_drift_by_days_before_the_approach(spark):
    rows = forecasts.approach_distance_drift(_forecasts(spark)).where("neo_id = '1'").orderBy("days_before").collect()
    assert [(r.days_before, r.forecasts, r.distancia_km, r.drift_km) for r in rows] == [
        (1, 1, Decimal("384400.000"), Decimal("0.000")), (3, 2, Decimal("1200.500"), Decimal("-383199.500")),
        (4, 1, Decimal("1000.000"), Decimal("-383400.000"))]


def test_watchlist_uses_the_forecasts_known_on_its_date(spark):
    def watched(as_of=None):
        rows = forecasts.hazard_watchlist(_forecasts(spark), as_of).collect()
        return [(r.neo_id, r.days_ahead, r.distancia_lunar) for r in rows]
    assert watched() == [("1", 1, Decimal("1.0000"))]
    assert watched(dt.date(2026, 7, 2)) == [("2", 0, Decimal("0.0000")), ("1", 3, Decimal("0.0031"))]
    assert watched(dt.date(2026, 7, 1)) == [("2", 1, Decimal("0.0000"))]
