"""Languages: held-out accuracy, spans of mixed texts, and the search against brute force."""

import itertools

import numpy as np
import pytest

from stellarlake.llm import languages
from tests.conftest import data_dir

# Sentences made up for the test.
ENGLISH = "The children were walking along the river when the weather changed and they had to go back home with their friends. "
GERMAN = "Die Kinder gingen am Fluss entlang, als sich das Wetter änderte und sie mit ihren Freunden nach Hause gehen mussten. "
RUSSIAN = "Дети шли вдоль реки, когда погода изменилась и им пришлось вернуться домой с друзьями. "


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, lang) for lang, t in (("en", ENGLISH), ("de", GERMAN), ("ru", RUSSIAN))] * 20
    return languages.learn(spark.createDataFrame([*rows, (None, "en"), ("no label", None), ("123", "xx")], "text string, lang string"))


def test_spans_of_mixed_texts(spark, model):
    texts = [ENGLISH + GERMAN + RUSSIAN, None, "", "12 !?", RUSSIAN + "das " + RUSSIAN, "x", ENGLISH * 2000, "das Wetter"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rows = {r.row.doc_id: r for r in languages.label(docs, docs.columns, model).collect()}
    assert model.languages == ["de", "en", "ru"]
    assert [s.lang for s in rows[0].spans] == ["en", "de", "ru"]
    cut = len(ENGLISH)
    assert texts[0][rows[0].spans[0].start:rows[0].spans[0].end] == ENGLISH[:-2]
    assert (rows[0].spans[1].start, texts[0][rows[0].spans[1].start:][:10]) == (cut, GERMAN[:10])
    for i in (1, 2, 3):
        assert (rows[i].lang, rows[i].share, rows[i].spans) == ("und", 0.0, [])
    assert rows[4].lang == "ru" and rows[5].lang in model.languages
    assert (rows[6].lang, rows[6].share, len(rows[6].spans)) == ("en", 1.0, 1)
    assert rows[7].lang == "de" and rows[7].row.lang == "clash"


def test_without_labels_nothing_is_predicted(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None)], "doc_id long, text string, lang string")
    found = languages.label(docs, ["doc_id"], languages.learn(docs)).collect()
    assert [(r.lang, r.share) for r in found] == [("und", 0.0)]


def test_best_path_equals_brute_force():
    draw = np.random.default_rng(1)
    sizes = [0, 5, 1, 4, 0, 3]
    ends = np.append(0, np.cumsum(sizes))
    scores = draw.normal(0, 2, (ends[-1], 3))
    found = languages.best_path(scores, ends, 1.5)

    def value(path, own):
        return sum(own[i, x] for i, x in enumerate(path)) - 1.5 * sum(x != y for x, y in zip(path, path[1:]))

    for a, b in zip(ends, ends[1:]):
        best = max(itertools.product(range(3), repeat=b - a), key=lambda path: value(path, scores[a:b]))
        assert tuple(found[a:b]) == best


def test_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = languages.document_languages(spark, folder).collect()
    held_out = [r for r in found if r.held_out]
    assert len(found) == len(truth) and len(held_out) > 250
    assert sum(truth[r.doc_id] == r.lang_pred for r in held_out) > 0.95 * len(held_out)
