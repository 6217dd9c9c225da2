"""Refresh of stored approaches: actions, history, versions, and a stop before the commit."""

from decimal import Decimal

import pytest

from stellarlake.operators import refresh
from stellarlake.schemas import APPROACHES_TABLE
from stellarlake.streaming.state import BatchState
from tests.fixtures import BASE, feed_doc, feed_file, feed_object, landing

EARLY, LATE = "2026-06-01T00:00:00", "2026-07-01T00:00:00Z"


def stored_row(spark_id, neo_id, day, km, ingestion=EARLY, name="n"):
    import datetime as dt
    return (spark_id, neo_id, name, dt.date.fromisoformat(day), day, None, Decimal("5.000000"), Decimal(km), 0, None, ingestion, "old")


@pytest.fixture()
def feeds(spark):
    """Two fetches of made-up forecasts: the second moves object 1 and adds object 5."""
    def doc(km, *more, ingestion="2026-06-10T00:00:00"):
        objects = [feed_object("1", km=km, kms="5"), feed_object("2", km="200", kms="5"), feed_object("3", km="333", kms="5")]
        return feed_doc({"2026-06-05": [*objects, *more]}, ingestion=ingestion)
    return landing(spark, [(feed_file(1), BASE, doc("111")),
                           (feed_file(2), BASE, doc("112", feed_object("5", km="500", kms="5"), feed_object("4", km="400", kms="5")))])


@pytest.fixture()
def stored(spark, feeds):
    name = refresh.latest_forecasts(refresh.A.valid_approaches(refresh.A.feed_entries(refresh.A.feed_files(feeds)))) \
        .where("neo_id = '2'").first()
    same = (8, "2", name.nome, name.data_referencia, name.data_aproximacao, name.diametro_km_avg, name.velocidade_kms,
            name.distancia_km, name.is_perigoso, name.magnitude, "other time", "other source")
    return spark.createDataFrame([
        stored_row(7, "1", "2026-06-05", "100"), stored_row(9, "1", "2026-06-05", "99"), same,
        stored_row(10, "3", "2026-06-05", "300", LATE), stored_row(11, "1", "2026-01-05", "100")], APPROACHES_TABLE)


def actions(rows):
    return sorted((r.neo_id, str(r.data_referencia), r.id, float(r.distancia_km), r.action) for r in rows.collect())


EXPECTED = [("1", "2026-01-05", 11, 100.0, "unchanged"), ("1", "2026-06-05", 7, 112.0, "updated"),
            ("2", "2026-06-05", 8, 200.0, "unchanged"), ("3", "2026-06-05", 10, 300.0, "unchanged"),
            ("4", "2026-06-05", 12, 400.0, "inserted"), ("5", "2026-06-05", 13, 500.0, "inserted")]


def test_refresh_keeps_history_and_settles(spark, scratch_dir, feeds, stored):
    versions = refresh.ApproachVersions(spark, f"{scratch_dir}/table")
    assert actions(versions.refresh(feeds, stored)) == EXPECTED
    assert sorted((r.id, float(r.distancia_km), r.batch_id) for r in versions.history().collect()) == [(7, 100.0, 1), (9, 99.0, 1)]
    again = versions.refresh(feeds, stored)
    assert [a[:4] for a in actions(again)] == [a[:4] for a in EXPECTED]
    assert {r.action for r in again.collect()} == {"unchanged"} and versions.history().count() == 2
    assert sorted(versions.rows(2).collect()) == sorted(versions.rows(1).collect())
    # Nothing changed, so the second version has no rows of its own.
    assert {r.version for r in BatchState(spark, f"{scratch_dir}/table").read_batch("months", 2).collect()} == {1}


@pytest.mark.parametrize("stop_at", ["history", "months", "_commits"])
def test_refresh_after_a_stop(spark, scratch_dir, feeds, stored, stop_at, monkeypatch):
    versions, whole = refresh.ApproachVersions(spark, f"{scratch_dir}/table"), BatchState.write

    def stopping(self, name, batch_id, df):
        if name == stop_at:
            raise InterruptedError
        whole(self, name, batch_id, df)

    def no_commit(self, batch_id):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(BatchState, "write", stopping)
        m.setattr(BatchState, "commit", no_commit)
        with pytest.raises(InterruptedError):
            versions.refresh(feeds, stored)
    assert versions.latest() == 0
    assert actions(versions.refresh(feeds, stored)) == EXPECTED
    assert versions.history().count() == 2 and versions.rows(1).count() == 6
