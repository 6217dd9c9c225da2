"""Feed-history analyses: small hand-made feeds and exactness bounds on the test tables."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from stellarlake.operators import approaches as A
from stellarlake.operators import feed_history as H
from stellarlake.operators import models
from stellarlake.sources import tables
from tests.conftest import data_dir
from tests.fixtures import feed_doc, feed_file, feed_object, landing


def two_fetches(spark):
    f0 = feed_doc({"2026-07-01": [feed_object("1", "100.0", "5", 1, 3, True, 20, name="Alpha "),
                                  feed_object("2", "50", "5", hazardous=False, name="beta")]})
    f1 = feed_doc({"2026-07-01": [feed_object("1", "90.5", "6", 1, 3, False, 21, name="Alpha"),
                                  feed_object("3", "10", "1", name="  ALPHA ")],
                   "2026-07-02": [feed_object("1", None, "6")]})
    t = dt.datetime(2026, 7, 1)
    return landing(spark, [(feed_file(0), t, f0), (feed_file(1), t + dt.timedelta(days=1), f1),
                           (feed_file(1), t + dt.timedelta(days=2), f1)])


def test_forecast_revisions_flag_changes_and_catalog(spark):
    df = two_fetches(spark)
    rev = {r.neo_id: r for r in H.forecast_revisions(df).collect()}
    one = rev["1"]
    assert (one.versions, one.first_distance_km, one.last_distance_km, one.distance_range_km,
            one.speed_range_kms, one.hazard_changed) == \
        (2, D("100.000"), D("90.500"), D("9.500"), D("1.000000"), True)
    assert [(r.neo_id, r.entries, r.hazardous_entries, r.safe_entries)
            for r in H.hazard_flag_changes(df).collect()] == [("1", 2, 1, 1)]
    cat = {r.neo_id: r for r in H.object_catalog(df).collect()}
    assert (cat["1"].nome, cat["1"].magnitude, cat["1"].is_perigoso, cat["1"].fetches) == \
        ("Alpha", D("21.000"), 0, 2)
    groups = {r.neo_id: (r.group_id, r.group_size) for r in H.object_alias_groups(spark, df).collect()}
    assert groups == {"1": ("1", 2), "3": ("1", 2), "2": ("2", 1)}


def test_nearest_listed_approach(spark):
    obj = feed_object("9", approaches=[
        {"miss_distance": {"kilometers": "500"}, "close_approach_date": "2026-07-01", "orbiting_body": "Earth"},
        {"miss_distance": {"kilometers": "abc"}},
        {"miss_distance": {"kilometers": "20"}, "close_approach_date": "2026-08-01", "orbiting_body": "Mars"},
        {"miss_distance": {"kilometers": "20.0"}, "close_approach_date": "2026-09-01", "orbiting_body": "Venus"}])
    df = landing(spark, [(feed_file(0), dt.datetime(2026, 7, 1),
                          feed_doc({"2026-07-01": [obj, feed_object("8", approaches=[])]}))])
    (row,) = H.nearest_listed_approach(df).collect()
    assert (row.nearest_km, row.nearest_position, row.nearest_date, row.nearest_body,
            row.first_is_nearest) == (20.0, 2, "2026-08-01", "Mars", False)


def test_approximate_monthly_statistics_are_close(spark):
    landing_df = tables.approach_landing(spark, data_dir("sf0.01"))
    entries = A.feed_entries(A.feed_files(landing_df))
    day = F.when(F.col("date_key").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date("date_key", "yyyy-MM-dd"))
    exact = {r.m: r.n for r in entries.where(F.col("neo_id").isNotNull() & day.isNotNull())
             .groupBy(F.date_format(day, "yyyy-MM").alias("m")).agg(F.count_distinct("neo_id").alias("n")).collect()}
    approx = {r.mes_referencia: r.distinct_objects
              for r in H.approx_distinct_objects_monthly(landing_df).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    values = {}
    for r in H.valid_history(landing_df).where("distancia_km is not null").select(
            F.date_format("data_referencia", "yyyy-MM").alias("m"), F.col("distancia_km").cast("double").alias("d")).collect():
        values.setdefault(r.m, []).append(r.d)
    q = {r.mes_referencia: r for r in H.approx_distance_quantiles_monthly(landing_df).collect()}
    for m, vs in values.items():
        vs.sort()

        def exact_q(p):
            return next(v for i, v in enumerate(vs) if (i + 1) >= p * len(vs))
        assert q[m].entries == len(vs)
        assert abs(q[m].median_km - exact_q(0.5)) <= 0.02 * exact_q(0.5)
        assert abs(q[m].p90_km - exact_q(0.9)) <= 0.02 * exact_q(0.9)


def auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.1", "sf0.01"])
def test_hazard_classifier_held_out_quality(spark, scale):
    stored = tables.stored_approaches(spark, data_dir(scale))
    scored = models.hazard_flag_classifier(stored)
    rows = scored.join(stored.select("id", "is_perigoso"), "id").where("id % 2 = 1").collect()
    pairs = [(r.probability, r.is_perigoso) for r in rows]
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    assert auc(pairs) >= 0.80
    majority = max(sum(y for _, y in pairs), sum(1 - y for _, y in pairs)) / len(pairs)
    accuracy = sum((p >= 0.5) == (y == 1) for p, y in pairs) / len(pairs)
    assert accuracy >= majority


def test_object_signature_changes(spark):
    got = [(r.neo_id, r.entries, r.magnitudes, r.diameters, r.first_magnitude, r.last_magnitude)
           for r in H.object_signature_changes(two_fetches(spark)).collect()]
    assert got == [("1", 2, 2, 1, D("20.000"), D("21.000"))]
