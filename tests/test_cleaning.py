"""Edge cases of cleaning, each on a few hand-made documents (values are invented)."""

import datetime as dt
import json
from decimal import Decimal as D

from stellarlake.operators import approaches as A
from stellarlake.operators import positions as P
from tests import fixtures
from tests.fixtures import feed_doc, feed_file, feed_object, landing, position_doc, position_file

T0 = dt.datetime(2026, 6, 2, 0, 0, 0)


def positions(spark, docs):
    return landing(spark, [(position_file(i), T0 + dt.timedelta(minutes=i), d)
                           for i, d in enumerate(docs)])


def feed(spark, *docs):
    return landing(spark, [(feed_file(i), T0 + dt.timedelta(days=i), d) for i, d in enumerate(docs)])


def test_position_reject_reasons_in_order(spark):
    docs = [
        "",                                                       # empty payload
        '{"timestamp": 1780272000, "iss_position": {"lat',        # truncated document
        position_doc("abc", "1.0", "2.0"),                        # bad timestamp
        position_doc(1780272001, "abc", "2.0"),                   # bad coordinate
        position_doc(1780272002, "10000", "2.0"),                 # overflow
        position_doc(1780272003, "9999.9999995", "2.0"),          # overflows once rounded
        position_doc(1780272004, "1.0", "2.0", message="x" * 51),  # too long
        position_doc(1780272005, "NaN", "2.0"),
        position_doc(1780272006, "1.0", "inf"),
        position_doc(1780272007, "1.2d", "2.0"),
        position_doc(1780272008, "", "2.0"),
        position_doc(1780272009, "95", "2.0"),                    # out of range but kept
    ]
    df = positions(spark, docs)
    got = {r.file_path: r.reason for r in P.position_rejects(df).collect()}
    expected = ["malformed", "malformed", "bad_timestamp", "bad_coordinate", "overflow", "overflow",
                "too_long", "bad_coordinate", "bad_coordinate", "bad_coordinate", "bad_coordinate"]
    assert got == {position_file(i): r for i, r in enumerate(expected)}
    kept = P.clean_positions(df).collect()
    assert [(r.timestamp_unix, r.latitude) for r in kept] == [(1780272009, D("95.000000"))]
    payloads = {r.file_path: r.payload for r in P.position_rejects(df).collect()}
    assert payloads[position_file(1)] == docs[1]


def test_incomplete_positions_list_what_is_missing(spark):
    docs = [
        position_doc(..., "1.0", "2.0"),
        position_doc(1780272000, None, "2.0"),
        position_doc(1780272001, position=None),
        position_doc(None, ..., ...),
        position_doc(1780272002, "", "2.0"),    # present but empty: rejected, not missing
    ]
    got = {r.file_path: r.missing for r in P.incomplete_positions(positions(spark, docs)).collect()}
    assert got == {position_file(0): "timestamp", position_file(1): "latitude",
                   position_file(2): "latitude,longitude",
                   position_file(3): "timestamp,latitude,longitude"}


def test_values_parse_leniently_and_round_half_away(spark):
    docs = [
        position_doc(1775001600.999, " 21.9100 ", "-4.50730e+01"),
        position_doc("1780272100", "-0.0000001", "0.0000005"),
        position_doc(-5.9, "1.0000005", "-1.0000005"),
    ]
    got = {r.timestamp_unix: r for r in P.clean_positions(positions(spark, docs)).collect()}
    a, b, c = got[1775001600], got[1780272100], got[-5]
    assert (a.latitude, a.longitude, a.quadrante) == (D("21.910000"), D("-45.073000"), "NW")
    # The stored value rounds to zero, the quadrant follows the unrounded value.
    assert (b.latitude, b.longitude, b.quadrante) == (D("0.000000"), D("0.000001"), "SE")
    assert (c.latitude, c.longitude) == (D("1.000001"), D("-1.000001"))
    assert a.timestamp_utc == dt.datetime(2026, 4, 1, 0, 0, 0) and a.hora_utc == 0


def test_first_arrival_wins_by_file_name_then_path(spark):
    docs = [
        ("iss/c001/2026/06/02/iss_raw_20260602_000010.json", position_doc(1780272000, "1", "1")),
        ("iss/c000/2026/06/02/iss_raw_20260602_000010.json", position_doc(1780272000, "2", "2")),
        ("iss/c000/2026/06/02/iss_raw_20260602_000005.json", position_doc(1780272000, "bad", "3")),
        ("iss/c009/2026/06/02/iss_raw_20260602_000020.json", position_doc(1780272000, "4", "4")),
    ]
    df = landing(spark, [(p, T0 + dt.timedelta(minutes=-i), d) for i, (p, d) in enumerate(docs)])
    (row,) = P.clean_positions(df).collect()
    assert row.latitude == D("2.000000")
    dups = {r.file_path: (r.winner_file_path, r.same_position)
            for r in P.position_duplicates(df).collect()}
    assert dups == {docs[0][0]: (docs[1][0], False), docs[3][0]: (docs[1][0], False)}


def test_earliest_copy_of_a_redelivered_file_is_the_file(spark):
    path = position_file(0)
    df = landing(spark, [
        (path, T0 + dt.timedelta(hours=2), position_doc(1780272000, "9", "9")),
        (path, T0, "{ truncated"),
        (path, T0, "{ truncated"),
        (position_file(1), T0, position_doc(1780272000, "1", "1")),
    ])
    assert {r.file_path: r.reason for r in P.position_rejects(df).collect()} == {path: "malformed"}
    assert [r.latitude for r in P.clean_positions(df).collect()] == [D("1.000000")]
    scan = {r.file_path: r for r in P.scan_position_snapshots(df).collect()}
    assert len(scan) == 2 and scan[path].malformed and scan[path].timestamp is None


def test_scan_keeps_json_number_literals(spark):
    doc = '{"timestamp": 1775001600.999, "iss_position": {"latitude": 22.0, ' \
          '"longitude": "-0.1"}, "message": "success"}'
    (row,) = P.scan_position_snapshots(positions(spark, [doc])).collect()
    assert (row.timestamp, row.latitude, row.longitude, row.message, row.source) == \
        ("1775001600.999", "22.0", "-0.1", "success", None)
    assert row.file_name == position_file(0).rsplit("/", 1)[1]


def test_results_do_not_depend_on_session_time_zone(spark):
    df = fixtures.golden_positions(spark)
    before = sorted(map(tuple, P.clean_positions(df).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = sorted(map(tuple, P.clean_positions(df).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_approach_entries_rejects_and_fallbacks(spark):
    doc = feed_doc({
        "2026-06-30": [
            feed_object("2001", approaches=[
                {"miss_distance": {"kilometers": "500"}, "relative_velocity": {"kilometers_per_second": "5"},
                 "close_approach_date_full": "2026-Jun-30 01:00"},
                {"miss_distance": {"kilometers": "1"}, "relative_velocity": {"kilometers_per_second": "9"}}]),
            feed_object("2002", "abc", "1d", hazardous="false", full=None),
            feed_object("2003", "10", "NaN", hazardous="maybe"),
            feed_object("2004", approaches=[]),
            feed_object("2005", "10", "inf", name="n" * 201),
            feed_object("2006", "1e30", "5"),
            feed_object("2007", "10", "5", dmin="0", dmax="0.2", hazardous=1),
            feed_object("2008", "10", "5", dmin="0.1", dmax="abc", hazardous=" TRUE "),
            None,
        ],
        "2026-13-01": [feed_object("2009", "10", "5")],
        "2026-07-01": [],
    })
    df = feed(spark, doc, "{ not json")
    rejects = {(r.date_key, r.list_position): r.reason for r in A.approach_rejects(df).collect()}
    assert rejects == {("2026-06-30", 2): "bad_hazard_flag", ("2026-06-30", 4): "too_long",
                       ("2026-06-30", 5): "overflow", ("2026-13-01", 0): "bad_date_key"}
    missing = {(r.date_key, r.list_position): r.missing for r in A.incomplete_approaches(df).collect()}
    assert missing == {("2026-06-30", 3): "distance,speed", ("2026-06-30", 8): "id,distance,speed"}
    clean = {r.neo_id: r for r in A.clean_approaches(df).collect()}
    assert set(clean) == {"2001", "2002", "2007", "2008"}
    assert (clean["2001"].distancia_km, clean["2001"].data_aproximacao) == (D("500.000"), "2026-Jun-30 01:00")
    assert (clean["2002"].distancia_km, clean["2002"].velocidade_kms, clean["2002"].is_perigoso,
            clean["2002"].data_aproximacao) == (None, None, 0, "2026-06-30")
    assert (clean["2007"].diametro_km_avg, clean["2007"].is_perigoso) == (None, 1)
    assert (clean["2008"].diametro_km_avg, clean["2008"].is_perigoso) == (None, 1)
    assert clean["2001"].source == "nasa_neows"


def test_unnest_and_scan_of_feed_documents(spark):
    doc = feed_doc({"2026-07-02": [feed_object("3", "7", "8", 0.5, 1.5, True, 22.0)],
                    "2026-07-01": [feed_object("1", "5", "6"), feed_object("2", "5", "6")]},
                   element_count=5)
    df = feed(spark, doc, "", json.dumps({"near_earth_objects": {}, "_ingestion_ts": "x"}))
    rows = sorted(A.unnest_feed(df).collect(), key=lambda r: (r.date_key, r.list_position))
    assert [(r.date_key, r.list_position, r.neo_id) for r in rows] == \
        [("2026-07-01", 0, "1"), ("2026-07-01", 1, "2"), ("2026-07-02", 0, "3")]
    assert (rows[2].magnitude, rows[2].hazard, rows[2].diameter_min) == ("22.0", "true", "0.5")
    scans = {r.file_path: r for r in A.scan_feed_snapshots(df).collect()}
    first = scans[feed_file(0)]
    assert (first.element_count, first.date_keys, first.entries) == (5, ["2026-07-02", "2026-07-01"], 3)
    assert scans[feed_file(1)].malformed and scans[feed_file(1)].entries is None
    assert (scans[feed_file(2)].date_keys, scans[feed_file(2)].entries) == ([], 0)


def test_parse_feed_measures_follows_the_lenient_rule(spark):
    texts = ["1.5", " 2 ", "-3e2", ".5", "5.", "+7", "NaN", "inf", "Infinity", "1.5d", "0x10", "", "abc",
             "1e", "--1"]
    objs = [feed_object(str(i), t, "1", t, "1") for i, t in enumerate(texts)]
    df = feed(spark, feed_doc({"2026-07-01": objs}))
    got = {r.list_position: (r.distance, r.diameter_min) for r in A.parse_feed_measures(df).collect()}
    expected = [1.5, 2.0, -300.0, 0.5, 5.0, 7.0] + [None] * 9
    assert [got[i][0] for i in range(len(texts))] == expected
    assert [got[i][1] for i in range(len(texts))] == expected


def test_timestamps_are_cut_not_rounded_and_far_years_kept(spark):
    docs = [position_doc("1780272005.9999999999", "1", "2"), position_doc("-.5", "1", "2"),
            position_doc("1.7802720069e9", "1", "2"), position_doc(1775001600000, "1", "2"),
            position_doc("9223372036855", "1", "2")]
    df = positions(spark, docs)
    kept = P.clean_positions(df).select("timestamp_unix").collect()
    assert sorted(r[0] for r in kept) == [0, 1780272005, 1780272006, 1775001600000]
    assert [r.reason for r in P.position_rejects(df).select("reason").collect()] == ["bad_timestamp"]
