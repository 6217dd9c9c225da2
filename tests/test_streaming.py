"""Stream ingest: restarts and replays give the same final rows as one uninterrupted run."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from stellarlake import workspace
from stellarlake.operators import approaches as A
from stellarlake.operators import feed_history, loading
from stellarlake.schemas import POSITIONS_TABLE, APPROACHES_TABLE, LANDING_SCHEMA
from stellarlake.streaming import ingest
from stellarlake.streaming.state import BatchState
from tests import fixtures
from tests.fixtures import landing, position_doc, position_file

T0 = dt.datetime(2026, 6, 1)


def drop_files(spark, landing_dir, batches, start=0):
    """Write each batch of landed rows as one Parquet file, modification times in order."""
    os.makedirs(landing_dir, exist_ok=True)
    for i, rows in enumerate(batches, start):
        tmp = f"{landing_dir}_tmp/{i}"
        landing(spark, rows).coalesce(1).write.mode("overwrite").parquet(tmp)
        (src,) = glob.glob(f"{tmp}/*.parquet")
        dst = f"{landing_dir}/batch-{i:04d}.parquet"
        os.replace(src, dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))


def position_batches():
    docs = [
        [(position_file(0), T0, position_doc(1780272000, "1", "1")),
         (position_file(1), T0, position_doc(1780272060, "bad", "1"))],
        # The same second again, and a late copy of the first file with other content.
        [(position_file(2), T0 + dt.timedelta(hours=1), position_doc(1780272000, "2", "2")),
         (position_file(0), T0 + dt.timedelta(hours=1), position_doc(1780272120, "3", "3")),
         (position_file(3), T0 + dt.timedelta(hours=1), position_doc(1780272180, "4", "4"))],
        # A file fetched long ago that lands late is still accepted.
        [("iss/c000/2026/01/01/iss_raw_20260101_000000.json", T0 + dt.timedelta(days=40),
          position_doc(1767225600, "5", "5"))],
    ]
    return docs


def run(spark, root, table, state, landing_dir):
    q = ingest.start(ingest.landing_stream(spark, landing_dir),
                     ingest.position_batch(spark, table, state), f"{root}/progress")
    q.awaitTermination()


def test_restart_equals_one_run(spark, tmp_path):
    batches = position_batches()
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    for root in (one, two):
        loading.create_table_if_absent(spark, f"{root}/table", POSITIONS_TABLE)
        ingest.save_profile_base(spark, f"{root}/table", f"{root}/state")
    drop_files(spark, f"{one}/landing", batches)
    run(spark, one, f"{one}/table", f"{one}/state", f"{one}/landing")
    drop_files(spark, f"{two}/landing", batches[:1])
    run(spark, two, f"{two}/table", f"{two}/state", f"{two}/landing")
    drop_files(spark, f"{two}/landing", batches[1:], start=1)
    run(spark, two, f"{two}/table", f"{two}/state", f"{two}/landing")

    def final(root):
        return sorted(map(tuple, loading.read_stored(spark, f"{root}/table", POSITIONS_TABLE)
                          .select("timestamp_unix", "latitude").collect()))
    assert final(one) == final(two) == [
        (1767225600, 5), (1780272000, 1), (1780272180, 4)]
    assert {r.file_path for r in ingest.quarantine(spark, f"{one}/state").collect()} == {position_file(1)}
    profile = {r.hora_utc: r.total_registros for r in ingest.hourly_profile(spark, f"{one}/state").collect()}
    assert sum(profile.values()) == 3
    hours = ingest.event_hour_counts(spark, f"{one}/state").collect()
    assert sum(r.positions for r in hours) == 3


def test_replayed_batch_adds_nothing(spark, tmp_path):
    table, state = str(tmp_path / "table"), str(tmp_path / "state")
    loading.create_table_if_absent(spark, table, POSITIONS_TABLE)
    fn = ingest.position_batch(spark, table, state)
    batch = landing(spark, position_batches()[0] + position_batches()[1])
    fn(batch, 0)
    fn(batch, 0)
    stored = loading.read_stored(spark, table, POSITIONS_TABLE)
    assert sorted(r.timestamp_unix for r in stored.collect()) == [1780272000, 1780272180]
    assert stored.select("id").distinct().count() == 2
    appended = ingest.appended_rows(spark, state, POSITIONS_TABLE)
    assert sorted(r.id for r in appended.collect()) == sorted(r.id for r in stored.collect())


def test_stored_keys_win_and_alerts_fire_once(spark, tmp_path):
    table, state = str(tmp_path / "neo"), str(tmp_path / "state")
    seed = fixtures.golden_approaches(spark)
    loading.append_unseen(spark, A.clean_approaches(seed).where(F.col("neo_id") == "1001"),
                          table, ["neo_id", "data_referencia"], APPROACHES_TABLE)
    fn = ingest.approach_batch(spark, table, state)
    fn(seed, 0)
    fn(seed, 0)
    got = {(r.neo_id, str(r.data_referencia)) for r in ingest.alerts(spark, state).collect()}
    assert got == {("1002", "2026-06-30"), ("1005", "2026-07-01")}
    assert loading.read_stored(spark, table, APPROACHES_TABLE).count() == 6


def test_catalog_is_the_same_for_any_cut_and_after_a_replay(spark, tmp_path):
    def doc(name, *days):
        return fixtures.feed_doc({d: [fixtures.feed_object("7", km="100", kms="5", name=name)] for d in days})

    files = [(fixtures.feed_file(5), T0, doc("new", "2026-06-03")),
             (fixtures.feed_file(6), T0, doc("newest", "2026-06-04", "2026-06-05")),
             (fixtures.feed_file(5), T0 + dt.timedelta(hours=1), doc("redelivered", "2026-06-03")),
             (fixtures.feed_file(1), T0 + dt.timedelta(days=30), doc("late", "2026-05-01")),
             (fixtures.feed_file(7), T0 + dt.timedelta(days=31), "{ truncated")]
    expected = feed_history.object_catalog(landing(spark, files)).collect()
    assert [(r.nome, str(r.first_listed), r.fetches) for r in expected] == [("newest", "2026-05-01", 3)]
    for n, cuts in enumerate(([[0, 1, 2, 3, 4]], [[0], [1], [2], [3], [4]], [[0, 1], [2, 3, 4]])):
        state = str(tmp_path / f"state-{n}")
        step = ingest.catalog_batch(spark, state)
        for batch_id, chosen in enumerate(cuts):
            rows = landing(spark, [files[i] for i in chosen])
            step(rows, batch_id)
            step(rows, batch_id)  # a replay of a committed batch
        assert ingest.object_catalog(spark, state).collect() == expected
    assert ingest.object_catalog(spark, str(tmp_path / "none")).count() == 0


def test_ledger_opens_few_folders(spark, tmp_path):
    state = BatchState(spark, str(tmp_path))
    for i in range(11):
        state.append("files", i, spark.createDataFrame([(i,)], "n int"), "n")
        assert sorted(r.n for r in state.earlier("files", i + 1).collect()) == list(range(i + 1))
    assert max(len(state._runs(n)) for n in range(51)) <= 6
    assert state.earlier("files", 0) is None and state.read("files").count() == 11


def test_batches_keep_parsed_files_not_payloads(spark, scratch_dir, monkeypatch):
    rows, kept = landing(spark, [r for batch in position_batches() for r in batch]), []
    persist = type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    ingest.position_batch(spark, f"{scratch_dir}/positions", f"{scratch_dir}/state")(rows, 0)
    ingest.approach_batch(spark, f"{scratch_dir}/approaches", f"{scratch_dir}/approach-state")(rows, 0)
    assert len(kept) == 2 and all("malformed" in columns for columns in kept)


def test_quarantine_keeps_only_what_it_writes(spark, scratch_dir, monkeypatch):
    rows, kept = landing(spark, [r for batch in position_batches() for r in batch]), []
    persist = type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    ingest.quarantine_batch(spark, f"{scratch_dir}/state")(rows, 0)
    assert kept == [["file_path", "landed_at", "reason", "payload"]]
    assert [r.reason for r in ingest.quarantine(spark, f"{scratch_dir}/state").collect()] == ["bad_coordinate"]


def test_shuffles_of_a_batch_grow_with_its_payloads(spark, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_BYTES", 10)
    landing = spark.range(40).selectExpr("'12345' AS payload")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with workspace.shuffles_sized_for(landing):
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 21
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_catalog_keeps_no_parsed_documents_in_memory(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "persist", None)
    landing = spark.createDataFrame([], LANDING_SCHEMA)
    ingest.catalog_batch(spark, f"{scratch_dir}/state")(landing, 0)
    assert ingest.object_catalog(spark, f"{scratch_dir}/state").count() == 0


def test_position_batches_get_more_tasks_for_more_payloads(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_BYTES", 50)
    tasks, delta = [], ingest._profile_delta

    def counted(rows):
        tasks.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return delta(rows)

    monkeypatch.setattr(ingest, "_profile_delta", counted)
    rows = [(position_file(i), T0, position_doc(1780272000 + i, "1", "1")) for i in range(5)]
    ingest.position_batch(spark, f"{scratch_dir}/table", f"{scratch_dir}/state")(landing(spark, rows), 0)
    assert tasks == [sum(len(payload) for *_, payload in rows) // 50 + 1]
    assert ingest.appended_rows(spark, f"{scratch_dir}/state", POSITIONS_TABLE).count() == 5
