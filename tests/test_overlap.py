"""Shared objects of months from merged summaries, and the ranges that a load looks up (rows are made up)."""

import datetime as dt

from stellarlake.operators import loading, overlap
from stellarlake.schemas import POSITION_KEY
from tests.fixtures import BASE, feed_doc, feed_file, feed_object, landing


def listing(month, ids):
    return feed_doc({f"2026-{month:02d}-05": [feed_object(str(i), km="1", kms="1") for i in ids], "2026-13-01": [feed_object("x")]})


def test_overlaps_from_summaries_added_one_by_one(spark, scratch_dir):
    listed = {1: range(300), 2: range(200, 500), 3: range(1000, 1010)}
    files = [(feed_file(m), BASE, listing(m, ids)) for m, ids in listed.items()] + [(feed_file(9), BASE, listing(1, range(250, 320)))]
    for one in [*files, files[0]]:
        summaries = overlap.add_documents(spark, landing(spark, [one]), f"{scratch_dir}/parts")
    whole = overlap.add_documents(spark, landing(spark, files), f"{scratch_dir}/whole")
    expected = [("2026-01", "2026-02", 500, 120), ("2026-01", "2026-03", 330, 0), ("2026-02", "2026-03", 310, 0)]
    for found in (summaries, whole):
        assert found.count() == 3 and sorted(map(tuple, overlap.month_overlaps(found).collect())) == expected
    assert overlap.month_overlaps(whole.limit(0)).count() == 0


def test_one_old_row_does_not_widen_the_lookup(spark):
    batch = spark.createDataFrame([(5,), *((10 ** 9 + i,) for i in range(50)), (None,)], "timestamp_unix long")
    assert loading.occupied_ranges(batch, "timestamp_unix", most=2) == [(5, 5), (10 ** 9, 10 ** 9 + 49)]
    stored = spark.createDataFrame([(i,) for i in (5, 6, 10 ** 8, 10 ** 9 + 7)], "timestamp_unix long")
    new = loading.unseen_rows(batch, stored, POSITION_KEY, "timestamp_unix")
    assert new.count() == 50 and new.where("timestamp_unix IN (5, 1000000007)").count() == 0
    days = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2026, 1, 1),), (dt.date(2026, 1, 3),)], "d date")
    assert loading.occupied_ranges(days, "d", most=2) == [(dt.date(2000, 1, 1),) * 2, (dt.date(2026, 1, 1), dt.date(2026, 1, 3))]
    assert loading.occupied_ranges(days.limit(0), "d") == []
