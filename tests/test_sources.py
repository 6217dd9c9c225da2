"""Raw landing store and feed backfill (the fetch function is a stand-in serving made-up data)."""

import datetime as dt
import json

from stellarlake.functions import fetch_time_from_name
from stellarlake.sources import feed_fetch
from tests.fixtures import feed_doc, feed_object, landing

POS = "iss/c000/2026/06/01/iss_raw_20260601_100000.json"
NEO = "neo/c000/2026/06/01/neo_raw_20260601_100000.json"


def test_backfill_requests_each_window_once(spark, tmp_path):
    calls = str(tmp_path / "calls")

    def fake_fetch(start, end):
        # Made-up response standing in for the remote service.
        with open(calls, "a") as f:
            f.write(start + "\n")
        return json.dumps({"links": {"self": f"https://feed.example.invalid/?start_date={start}&api_key=SECRET"},
                           "element_count": 0, "near_earth_objects": {start: []}})

    windows = feed_fetch.run_windows(spark, dt.date(2026, 6, 1), dt.date(2026, 6, 3))
    assert [(r.start_date, r.end_date) for r in windows.orderBy("run_date").collect()] == [
        (dt.date(2026, 6, d), dt.date(2026, 6, d + 7)) for d in (1, 2, 3)]
    run_time = dt.datetime(2026, 7, 1, 8, 30, 5, tzinfo=dt.timezone.utc)
    for _ in range(2):
        landed = feed_fetch.backfill(spark, windows, fake_fetch, run_time, str(tmp_path / "raw"), concurrency=2)
        assert landed.count() == 3
        rows = landed.withColumn("fetched", fetch_time_from_name("file_path")).orderBy("file_path").collect()
    assert [next(iter(json.loads(r.payload)["near_earth_objects"])) for r in rows] == [
        "2026-06-01", "2026-06-02", "2026-06-03"]
    assert all(r.source == "nasa_neows" and "SECRET" not in r.payload for r in rows)
    assert {r.fetched for r in rows} == {run_time.replace(tzinfo=None)}
    with open(calls) as f:
        assert sorted(f.read().split()) == ["2026-06-01", "2026-06-02", "2026-06-03"]
