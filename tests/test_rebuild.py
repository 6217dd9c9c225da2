"""Repair, reprocessing and gap filling of stored tables and landed feeds (all rows are made up)."""

import datetime as dt
import json
import random
from decimal import Decimal

from stellarlake.operators import approaches as A
from stellarlake.operators import positions as P
from stellarlake.operators import repair
from stellarlake.plans import reprocess
from stellarlake.schemas import APPROACHES_TABLE, POSITIONS_TABLE
from tests.fixtures import BASE, feed_doc, feed_file, feed_object, landing, position_doc, position_file

NOON = 1780315200  # 2026-06-01 12:00:00 UTC


def position(i, ts, lat="1", lon="1", hour=12, letters="NE", message="success", utc=dt.datetime(2026, 6, 1, 12)):
    return (i, ts, utc, Decimal(lat), Decimal(lon), hour, letters, message, "t", "s")


def test_repair_logs_every_change_once(spark, scratch_dir):
    positions = spark.createDataFrame([
        position(1, NOON), position(2, NOON, "-1", "0", None, "SW", "nan"), position(3, NOON, "0", "-2", 3, "SE", ""),
        position(4, NOON, utc=dt.datetime(2026, 6, 1, 12, 0, 0, 500000), letters=None)], POSITIONS_TABLE)
    day = dt.date(2026, 6, 5)
    approaches = spark.createDataFrame([
        (5, "nan", "nan", day, "", None, None, None, None, None, None, "s"),
        (6, "1", None, day, None, None, None, None, None, None, "t", "s")], APPROACHES_TABLE)
    log = repair.repair_stored_tables(spark, positions, approaches, f"{scratch_dir}/once")
    assert sorted(map(tuple, log.collect()), key=str) == sorted([
        ("iss_positions", 2, "hora_utc", None, "12"), ("iss_positions", 2, "message", "nan", None),
        ("iss_positions", 3, "hora_utc", "3", "12"), ("iss_positions", 3, "quadrante", "SE", "NW"),
        ("iss_positions", 3, "message", "", None), ("iss_positions", 4, "quadrante", None, "NE"),
        ("iss_positions", 4, "timestamp_utc", "2026-06-01 12:00:00.5", "2026-06-01 12:00:00"),
        ("neo_objects", 5, "nome", "nan", None), ("neo_objects", 5, "data_aproximacao", "", "2026-06-05")], key=str)
    copies = [spark.read.schema(s).parquet(f"{scratch_dir}/once/{n}")
              for n, s in (("iss_positions", POSITIONS_TABLE), ("neo_objects", APPROACHES_TABLE))]
    assert [c.count() for c in copies] == [4, 2]
    assert repair.repair_stored_tables(spark, *copies, f"{scratch_dir}/twice").count() == 0


def test_reprocessing_lists_what_a_rebuild_changes(spark, scratch_dir):
    pos = landing(spark, [(position_file(i), BASE, position_doc(NOON + i, "10", "20")) for i in range(3)])
    neo = landing(spark, [(feed_file(1), BASE, feed_doc({"2026-06-05": [feed_object("1", km="100", kms="5")]}))])
    clean = {r.timestamp_unix: r for r in P.clean_positions(pos).collect()}

    def stored(i, ts, **changes):
        row = clean.get(ts, clean[NOON]).asDict() | {"timestamp_unix": ts, "id": i, "ingestion_ts": "other", "source": None}
        return tuple((row | changes)[c] for c in POSITIONS_TABLE.names)

    positions = spark.createDataFrame([
        stored(4, NOON), stored(9, NOON, hora_utc=1), stored(5, NOON + 1, hora_utc=None, latitude=Decimal(9)), stored(6, 5)], POSITIONS_TABLE)
    approaches = spark.createDataFrame([], APPROACHES_TABLE)
    found = reprocess.reprocess_history(spark, pos, neo, positions, approaches, scratch_dir)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("positions", NOON + 1, None, None, "changed", ["latitude", "hora_utc"]), ("positions", NOON + 2, None, None, "only_rebuilt", []),
        ("positions", 5, None, None, "only_stored", []),
        ("approaches", None, "1", dt.date(2026, 6, 5), "only_rebuilt", [])], key=str)
    rebuilt = spark.read.schema(POSITIONS_TABLE).parquet(f"{scratch_dir}/iss_positions")
    assert {r.timestamp_unix: r.id for r in rebuilt.collect()} == {NOON: 4, NOON + 1: 5, NOON + 2: 10}
    assert rebuilt.drop("id").exceptAll(P.clean_positions(pos).select(*POSITIONS_TABLE.names[1:])).count() == 0


def empty_service(start, end):
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    return json.dumps({"near_earth_objects": {
        (dt.date.fromisoformat(start) + dt.timedelta(days=i)).isoformat(): [] for i in range(days + 1)}})


def test_rebuild_does_not_compare_copies_of_stored_documents(spark, scratch_dir, monkeypatch):
    def fail(files):
        raise AssertionError("the raw store holds every file once")

    monkeypatch.setattr(P, "earliest_copy", fail)
    monkeypatch.setattr(A, "earliest_copy", fail)
    landed = landing(spark, [(position_file(0), BASE, position_doc(NOON, "1", "1"))] * 2)
    found = reprocess.reprocess_history(spark, landed, landing(spark, []), spark.createDataFrame([], POSITIONS_TABLE),
                                        spark.createDataFrame([], APPROACHES_TABLE), scratch_dir)
    assert [(r.timestamp_unix, r.status) for r in found.collect()] == [(NOON, "only_rebuilt")]
