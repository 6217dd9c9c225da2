"""Distributed operators checked against brute-force versions on small hand-built rows."""

import datetime as dt
import math
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stellarlake.operators import feed_history, ranking, reports, sampling, stored
from stellarlake.schemas import APPROACHES_TABLE, POSITIONS_TABLE


def approaches_rows(spark, rows):
    """Stored approach rows from (id, neo_id, date, km, kms, flag) tuples; other columns NULL."""
    full = [(i, n, None, d, None, None, None if v is None else D(v),
             None if k is None else D(k), f, None, None, None) for i, n, d, k, v, f in rows]
    return spark.createDataFrame(full, APPROACHES_TABLE)


def test_global_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    values = [None if rnd.random() < 0.1 else rnd.choice([1, 2, 2, 3, 5, 8, 8, 8]) + rnd.random() // 0.5
              for _ in range(400)]
    values += [7.0] * 150  # a value held by a third of the rows
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: r.rk for r in ranking.global_rank_desc_nulls_first(df, "v", "rk", buckets=8).collect()}
    for i, v in enumerate(values):
        expected = 1 if v is None else 1 + sum(1 for w in values if w is None or w > v)
        assert got[i] == expected


def test_ranking_nulls_first_and_ties(spark):
    df = approaches_rows(spark, [
        (1, "a", dt.date(2026, 1, 1), "10", None, 1),
        (2, "b", dt.date(2026, 1, 1), "10", "5", 1),
        (3, "c", dt.date(2026, 1, 1), "10", "5", 1),
        (4, "d", dt.date(2026, 1, 1), "10", "4.999999", 1),
        (5, "e", dt.date(2026, 1, 1), "10", "99", 0),
        (6, "f", dt.date(2026, 1, 1), "10", "99", None),
    ])
    got = [(r.neo_id, r.ranking_velocidade, r.velocidade_kms)
           for r in reports.hazard_speed_ranking(df).collect()]
    assert got == [("a", 1, None), ("b", 2, D("5.000")), ("c", 2, D("5.000")), ("d", 4, D("5.000"))]


def test_nearest_cut_uses_unrounded_values_and_tie_breakers(spark):
    rows = [(i, f"{100 - i:03d}", dt.date(2026, 1, 1 + i), "5.0", "1", 0) for i in range(11)]
    rows += [(20, "zzz", dt.date(2026, 1, 1), None, "1", 0), (21, "aaa", dt.date(2026, 1, 1), "4.999", "1", 0)]
    got = [r.neo_id for r in reports.nearest_approaches(approaches_rows(spark, rows)).collect()]
    assert got == ["aaa"] + sorted(f"{100 - i:03d}" for i in range(11))[:9]


def test_monthly_mean_is_exact_before_rounding(spark):
    rows = [(0, "x", dt.date(2026, 2, 1), "0.499", "1", 0)]
    rows += [(i, "x", dt.date(2026, 2, 1), "0.5", "1", 0) for i in range(1, 3000)]
    rows += [(5000, "y", dt.date(2026, 2, 2), None, "1", 0)]
    (row,) = reports.monthly_distance(approaches_rows(spark, rows)).collect()
    assert (row.total_neos, row.distancia_media_km, row.distancia_minima_km) == (3001, D("0"), D("0"))


def positions_rows(spark, stamps, coords=None):
    rows = []
    for i, ts in enumerate(stamps):
        lat, lon = coords[i] if coords else (0.0, 0.0)
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ts)
        rows.append((i + 1, ts, t, D(str(lat)), D(str(lon)), t.hour, "NE", "success", "x", "src"))
    return spark.createDataFrame(rows, POSITIONS_TABLE)


def test_gaps_and_jumps_match_brute_force(spark):
    rnd = random.Random(5)
    stamps = sorted(rnd.sample(range(1_780_000_000, 1_780_000_000 + 5 * 86400), 300))
    coords = [(round(rnd.uniform(-51, 51), 6), round(rnd.uniform(-180, 180), 6)) for _ in stamps]
    df = positions_rows(spark, stamps, coords)
    gaps = {(r.gap_start, r.gap_end) for r in stored.position_feed_gaps(df, 1800).collect()}
    assert gaps == {(a, b) for a, b in zip(stamps, stamps[1:]) if b - a > 1800}

    def hav(p, q):
        la1, lo1, la2, lo2 = map(math.radians, (p[0], p[1], q[0], q[1]))
        a = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))

    jumps = {r.timestamp_unix: r.speed_kms for r in stored.implausible_position_jumps(df, 8.5).collect()}
    expected = {}
    for i in range(1, len(stamps)):
        p = (float(D(str(coords[i - 1][0]))), float(D(str(coords[i - 1][1]))))
        q = (float(D(str(coords[i][0]))), float(D(str(coords[i][1]))))
        speed = hav(p, q) / (stamps[i] - stamps[i - 1])
        if speed > 8.5:
            expected[stamps[i]] = speed
    assert set(jumps) == set(expected)
    assert all(abs(jumps[k] - expected[k]) < 1e-9 * max(1, expected[k]) for k in expected)


def test_rollup_levels_sum_up(spark):
    df = positions_rows(spark, list(range(1_780_000_000, 1_780_000_000 + 7200 * 20, 7200)))
    df = df.withColumn("quadrante", F.when(F.col("id") % 3 == 0, None).otherwise(
        F.when(F.col("id") % 2 == 0, "NE").otherwise("SW")))
    rows = stored.quadrant_hour_rollup(df).collect()
    cells = [r for r in rows if r.level == "cell"]
    quads = {r.quadrante: r.positions for r in rows if r.level == "quadrant"}
    (total,) = [r.positions for r in rows if r.level == "all"]
    assert total == 20 and sum(quads.values()) == 20
    for q, n in quads.items():
        assert sum(r.positions for r in cells if r.quadrante == q) == n


def test_stratified_sample_sizes_within_bounds(spark):
    rows = [(i, i % 7 if i % 11 else None) for i in range(60000)]
    rows += [(100000 + i, 3) for i in range(30000)]   # one stratum holds a third of the rows
    df = spark.createDataFrame(rows, "id long, stratum int")
    s1 = sampling.stratified_sample(df, "stratum", "id", 0.05, seed=1)
    s2 = sampling.stratified_sample(df, "stratum", "id", 0.05, seed=1)
    got = {r.stratum: r.n for r in s1.groupBy("stratum").agg(F.count("*").alias("n")).collect()}
    sizes = {r.stratum: r.n for r in df.groupBy("stratum").agg(F.count("*").alias("n")).collect()}
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - n * 0.05) <= sampling.expected_bound(n, 0.05)
    assert sorted(r.id for r in s1.collect()) == sorted(r.id for r in s2.collect())
    assert s1.select("id").distinct().count() == s1.count()


def test_connected_components_match_union_find(spark):
    rnd = random.Random(9)
    edges = [(f"id{rnd.randrange(60):02d}", f"k{rnd.randrange(45)}") for _ in range(80)]
    edges += [(f"id{i:02d}", f"chain{i}") for i in range(60, 70)] + \
             [(f"id{i + 1:02d}", f"chain{i}") for i in range(60, 69)]
    df = spark.createDataFrame(edges, "neo_id string, key string")
    got = {r.neo_id: r.label for r in feed_history.connected_components(spark, df, "neo_id", "key").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for ns in by_key.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    for n, _ in edges:
        members = [m for m, _ in edges if find(m) == find(n)]
        assert got[n] == min(members)


def test_name_key_normalisation(spark):
    df = spark.createDataFrame([("  Foo\t  Bar ",), ("foo bar",), ("   ",)], "name string")
    assert [r.k for r in df.select(feed_history.name_key(F.col("name")).alias("k")).collect()] == \
        ["foo bar", "foo bar", ""]


def test_approach_time_parsing(spark):
    df = spark.createDataFrame([
        (1, "2026-Jun-30 04:05", dt.date(2026, 6, 30)), (2, " 2026-JUN-01 23:59 ", dt.date(2026, 6, 2)),
        (3, "2026-06-30", dt.date(2026, 6, 30)), (4, "2026-Feb-30 01:00", dt.date(2026, 2, 1)),
        (5, "soon", dt.date(2026, 1, 1)), (6, None, dt.date(2026, 1, 1))],
        "id long, data_aproximacao string, data_referencia date")
    got = {r.id: (r.approach_at, r.same_day) for r in stored.approach_times(df).collect()}
    assert got == {1: (dt.datetime(2026, 6, 30, 4, 5), True), 2: (dt.datetime(2026, 6, 1, 23, 59), False),
                   3: (dt.datetime(2026, 6, 30), True), 4: (None, None), 5: (None, None), 6: (None, None)}


def test_stored_table_checks(spark):
    t = dt.datetime(2026, 1, 1, 5, 0, 0)
    rows = [
        (1, 1767243600, t, D("1"), D("1"), 5, "NE", "success", "x", "s"),
        (2, 1767243600, t, D("0"), D("-1"), 5, "SW", "nan", "x", "s"),      # zero may be S
        (3, 1767243600, t, D("1"), D("1"), None, "NW", "success", "", "s"),
        (4, 1767243601, t, D("-1"), D("1"), 4, None, "success", "x", "s"),
    ]
    df = spark.createDataFrame(rows, POSITIONS_TABLE)
    neo = spark.createDataFrame([], APPROACHES_TABLE)
    got = {(r.id, r.problem) for r in stored.stored_table_checks(df, neo).collect()}
    assert got == {(2, "nan_text"), (3, "hour_mismatch"), (3, "quadrant_mismatch"), (3, "empty_text"),
                   (4, "hour_mismatch"), (4, "quadrant_mismatch"), (4, "time_mismatch")}


def test_magnitude_diameter_fit_recovers_a_line(spark):
    rows = [(i, "x", dt.date(2026, 1, 1), None, None, 0) for i in range(20)]
    df = approaches_rows(spark, rows).drop("magnitude", "diametro_km_avg")
    df = df.withColumn("magnitude", (F.col("id") + 15).cast("decimal(8,3)")) \
        .withColumn("diametro_km_avg", F.pow(F.lit(10.0), 3.0 - 0.2 * (F.col("id") + 15)).cast("decimal(12,6)"))
    (fit,) = stored.magnitude_diameter_fit(df.where("diametro_km_avg > 0")).collect()
    assert fit.slope == pytest.approx(-0.2, abs=0.01) and fit.r2 > 0.99
