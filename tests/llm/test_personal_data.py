"""The tagger finds items in notations that no pattern covers. All contact data here is made up."""

import itertools
import random

import numpy as np
import pytest

from stellarlake.llm import personal_data
from stellarlake.llm.tagger import Tagger

WORDS = "the order was sent on monday and we look at it again when they call from room number or page".split()


def prose(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(WORDS) for _ in range(n))


def usual_item(kind: str, draw: random.Random) -> str:
    def digits(n):
        return "".join(draw.choice("0123456789") for _ in range(n))

    if kind == "email":
        return f"{draw.choice(['jo', 'ann', 'lee'])}{draw.choice(['.', '_'])}{digits(2)}@{draw.choice(['mail', 'web'])}.example.com"
    if kind == "ip":
        return ".".join(str(draw.randrange(256)) for _ in range(4))
    if kind == "phone":
        return f"+49 ({digits(3)}) {digits(3)}-{digits(4)}"
    start = "4" + digits(14)
    return start + next(d for d in "0123456789" if personal_data.luhn(start + d))


@pytest.fixture(scope="module")
def found(spark):
    draw = random.Random(3)
    usual = [f"{prose(draw, 30)} {usual_item(personal_data.KINDS[i % 4], draw)} {prose(draw, 30)}" for i in range(400)]
    items = ["jo at example dot com", "10.0.0[.]1", "0175557713", "lee.marsh (at) example.org", "4111.1111.1111.1111",
             "192 dot 168 dot 7 dot 20", "0049/175/555/7713"]
    hidden = [(f"{prose(draw, 200)} {item} {prose(draw, 20)}", item) for item in items for _ in range(6)]
    clean = [f"{prose(draw, 100)} 2024-05-17 at 10:30, 1,250 items. {prose(draw, 100)}" for _ in range(60)]
    texts = usual + [t for t, _ in hidden] + clean
    rows = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"])
    spans = {r["row"]["doc_id"]: [texts[r["row"]["doc_id"]][s["start"]:s["end"]] for s in r["added"]] for r in rows.collect()}
    return [(item, spans[400 + i]) for i, (_, item) in enumerate(hidden)], [spans[i] for i in range(442, 502)]


def test_tagger_finds_unusual_notations_anywhere_in_a_text(found):
    hidden, _ = found
    assert {item for item, spans in hidden if item in spans} == {item for item, _ in hidden}
    assert sum(item in spans for item, spans in hidden) >= 0.8 * len(hidden)


def test_tagger_leaves_clean_texts_alone(found):
    assert sum(map(len, found[1])) <= 1


def test_repeated_items_are_learned_once(spark):
    rows = [(f"call +1 (017) 555-7713 or {i}.0.0.1",) for i in range(50)]
    items = personal_data.training_items(spark.createDataFrame(rows, "text string"))
    assert sum(r["kind"] == "phone" for r in items) == 1 and sum(r["kind"] == "ip" for r in items) == 50


def test_texts_are_read_once_without_filling_up_windows():
    class Counting:
        read = 0

        def decode(self, x, sizes=None):
            self.read += x.size if sizes is None else int(sizes.sum())
            return np.zeros(x.shape, np.int8)

    texts, tagger = ["a" * n for n in (5000, 0, 460, 1, 900)], Counting()
    assert personal_data.tagged_spans(texts, tagger, [[] for _ in texts]) == [[]] * 5
    assert sum(map(len, texts)) <= tagger.read < 1.1 * sum(map(len, texts))


def test_windows_of_any_length_are_decoded_as_if_alone():
    tagger, draw = Tagger(3, hidden=4), np.random.default_rng(2)
    tagger.p["next"], tagger.p["bias"] = draw.normal(0, 1, (3, 3)), np.array([0.5, 0, 0])
    tagger.p["out"] *= 20
    x, sizes = draw.integers(0, 97, (40, 7)), np.sort(draw.integers(1, 8, 40))[::-1]
    tags = tagger.decode(x, sizes)
    for row, size, found in zip(x, sizes, tags):
        scores, places = tagger._scores(row[None, :size])[0][0], np.arange(size)
        best = max(itertools.product(range(3), repeat=int(size)), key=lambda way: scores[places, way].sum()
                   + sum(tagger.p["next"][a, b] for a, b in itertools.pairwise(way)))
        assert tuple(found) == best + (0,) * (7 - size)
    assert tags.any(axis=1).any() and not tags.any(axis=1).all()
