"""The whole path from raw documents to the five reports on a hand-made fixture."""

from decimal import Decimal as D

import pytest

from stellarlake.operators import approaches as A
from stellarlake.operators import loading, reports
from stellarlake.operators import positions as P
from stellarlake.schemas import APPROACH_KEY, APPROACHES_TABLE, POSITION_KEY, POSITIONS_TABLE
from tests import fixtures


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    pos = loading.append_unseen(spark, P.clean_positions(fixtures.golden_positions(spark)),
                                f"{root}/pos", POSITION_KEY, POSITIONS_TABLE)
    neo = loading.append_unseen(spark, A.clean_approaches(fixtures.golden_approaches(spark)),
                                f"{root}/neo", APPROACH_KEY, APPROACHES_TABLE)
    assert pos.count() == 5 and neo.count() == 6
    return (loading.read_stored(spark, f"{root}/pos", POSITIONS_TABLE),
            loading.read_stored(spark, f"{root}/neo", APPROACHES_TABLE))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_hourly_profile(stored):
    assert rows(reports.hourly_profile(stored[0])) == [
        (0, 2, D("-0.0001"), D("-0.0001")),
        (1, 1, D("0.0000"), D("0.0000")),
        (2, 1, D("51.5000"), D("-0.1000")),
        (23, 1, D("-33.9000"), D("151.2000")),
    ]


def test_nearest_approaches(stored):
    got = [(r.neo_id, r.distancia_km, r.velocidade_kms, r.diametro_metros,
            r.potencialmente_perigoso, r.data_referencia)
           for r in reports.nearest_approaches(stored[1]).collect()]
    assert got == [
        ("1003", D("100001"), D("5.500"), D("15.0"), "NÃO", "2026-06-30"),
        ("1001", D("384400"), D("10.000"), D("200.0"), "SIM", "2026-06-30"),
        ("1004", D("500000"), D("7.000"), D("100.0"), "NÃO", "2026-06-30"),
        ("1002", D("768801"), D("10.000"), None, "SIM", "2026-06-30"),
        ("1001", D("1922000"), D("25.000"), D("200.0"), "SIM", "2026-07-01"),
        ("1005", D("3844000"), D("25.000"), D("1500.0"), "SIM", "2026-07-01"),
    ]


def test_monthly_distance(stored):
    assert rows(reports.monthly_distance(stored[1])) == [
        ("2026-06", 4, D("438300"), D("100001"), D("768801")),
        ("2026-07", 2, D("2883000"), D("1922000"), D("3844000")),
    ]


def test_quadrant_extents(stored):
    assert rows(reports.quadrant_extents(stored[0])) == [
        ("NE", 2, D("0.0000"), D("10.0000"), D("0.0000"), D("20.0000")),
        ("NW", 1, D("51.5000"), D("51.5000"), D("-0.1000"), D("-0.1000")),
        ("SE", 1, D("-33.9000"), D("-33.9000"), D("151.2000"), D("151.2000")),
        ("SW", 1, D("-10.0001"), D("-10.0001"), D("-20.0001"), D("-20.0001")),
    ]


def test_hazard_speed_ranking(stored):
    got = [(r.neo_id, r.velocidade_kms, r.distancia_em_distancias_lunares, r.diametro_metros,
            r.magnitude, r.data_referencia, r.ranking_velocidade)
           for r in reports.hazard_speed_ranking(stored[1]).collect()]
    assert got == [
        ("1001", D("25.000"), D("5.0000"), D("200.0"), D("20.13"), "2026-07-01", 1),
        ("1005", D("25.000"), D("10.0000"), D("1500.0"), D("17.50"), "2026-07-01", 1),
        ("1001", D("10.000"), D("1.0000"), D("200.0"), D("20.13"), "2026-06-30", 3),
        ("1002", D("10.000"), D("2.0000"), None, D("21.00"), "2026-06-30", 4),
    ]


def test_load_twice_inserts_nothing(spark, tmp_path):
    path = str(tmp_path / "pos")
    clean = P.clean_positions(fixtures.golden_positions(spark))
    first = loading.append_unseen(spark, clean, path, POSITION_KEY, POSITIONS_TABLE)
    ids = sorted(r.id for r in first.collect())
    assert ids == [1, 2, 3, 4, 5]
    again = loading.append_unseen(spark, clean, path, POSITION_KEY, POSITIONS_TABLE)
    assert again.count() == 0
    assert loading.read_stored(spark, path, POSITIONS_TABLE).count() == 5
