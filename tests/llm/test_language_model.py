"""Training of the class model, and what it reads of the texts."""

import numpy as np
import pyarrow as pa

from stellarlake.llm import language_model, words
from stellarlake.llm.words import hashed_words, text_bytes


def test_every_token_trains_the_model(spark):
    text = " ".join(f"word{i}" for i in range(40))
    weights = language_model.train(spark.createDataFrame([(text,)], "text string"))
    rows = language_model.features(language_model.tokens(pa.record_batch({"text": [text]})))
    assert weights[rows].any(axis=2).all()


def test_errors_are_summed_by_row():
    draw = np.random.default_rng(3)
    rows = np.minimum(draw.geometric(0.02, (300, 4)), 200)
    error = draw.normal(size=(300, 5))
    expected = np.zeros((201, 5))
    np.add.at(expected, rows.ravel(), np.repeat(error, 4, axis=0))
    row, total = language_model.summed_by_row(error, rows)
    assert row.tolist() == np.unique(rows).tolist()
    assert np.allclose(total, expected[row])
    assert np.allclose(language_model.summed_by_row(error[:1], np.array([[3, 1, 2, 9]]))[1], error[:1])


def test_words_of_a_group_are_found_once(spark):
    docs = spark.createDataFrame([(i, f"a b{i}") for i in range(20)], "doc_id long, text string")
    plan = language_model.score(docs)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "FlatMapGroupsInArrow" not in plan


def test_hashes_do_not_depend_on_blocks(monkeypatch):
    texts = text_bytes(pa.array(["Some words, of a text", None, "longer" * 9 + " ones", " ", "some"]))
    whole = hashed_words(texts).hashes.tolist()
    monkeypatch.setattr(words, "_BLOCK", 7)
    assert hashed_words(texts).hashes.tolist() == whole
    assert whole[0] == whole[-1] and len(set(whole)) == len(whole) - 1
