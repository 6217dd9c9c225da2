"""Physical plans keep the properties the jobs rely on at scale."""

from stellarlake.operators import approaches as A
from stellarlake.operators import positions as P
from stellarlake.operators import reports
from stellarlake.sources import tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_wins_aggregates_before_the_shuffle(spark):
    text = plan(P.clean_positions(tables.position_landing(spark, data_dir("sf0.001"))))
    assert "partial_min" in text
    assert "WindowGroupLimit" in text


def test_cleaning_and_reports_run_without_python(spark):
    sf = data_dir("sf0.001")
    stored_pos, stored_neo = tables.stored_positions(spark, sf), tables.stored_approaches(spark, sf)
    for df in (P.clean_positions(tables.position_landing(spark, sf)),
               A.clean_approaches(tables.approach_landing(spark, sf)),
               reports.hourly_profile(stored_pos), reports.nearest_approaches(stored_neo),
               reports.monthly_distance(stored_neo), reports.quadrant_extents(stored_pos),
               reports.hazard_speed_ranking(stored_neo)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_nearest_is_a_top_k(spark):
    text = plan(reports.nearest_approaches(tables.stored_approaches(spark, data_dir("sf0.001"))))
    assert "TakeOrderedAndProject" in text


def test_speed_rank_has_no_window_over_all_rows(spark):
    text = plan(reports.hazard_speed_ranking(tables.stored_approaches(spark, data_dir("sf0.01"))))
    assert "rank(" not in text


def test_copies_of_a_file_are_sorted_after_the_shuffle_only(spark):
    text = plan(P.position_files(tables.position_landing(spark, data_dir("sf0.001"))))
    assert "Sort" in text and "Sort" not in text.rsplit("Exchange", 1)[1]


def test_listing_duplicates_parses_each_document_once(spark):
    assert "from_json" not in plan(P.position_duplicates(tables.position_landing(spark, data_dir("sf0.001"))))
