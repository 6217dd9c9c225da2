"""Operators on small rows, odd ones included, against brute force or an exact round trip."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stellarlake.llm import (embeddings, language_model, mixing, near_duplicates, packing, passages,
                             personal_data, quality, sharding, token_store)
from stellarlake.llm.tagger import Tagger
from stellarlake.llm.tokens import default_tokenizer
from stellarlake.workspace import new_work_dir

SCHEMA = "doc_id long, text string, source string, size string, row string"


def prose(seed: int, n: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(list("aeiou") + list("bdklmnrst"), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with copies, near copies, a shared passage, and odd ones."""
    base, passage = prose(1, 120), prose(2, 60)
    near = base[:60] + ["changed"] + base[61:]
    return {
        1: " ".join(base), 2: " ".join(base), 3: " ".join(near), 4: " ".join(prose(3, 90)),
        5: " ".join(prose(4, 50) + passage + prose(5, 50)), 6: " ".join(prose(6, 40) + passage + prose(7, 70)),
        7: None, 8: "", 9: " \n\t ", 10: "one", 11: "a  b \n c\n\nd   é\U0001f600 ", 12: " ".join(prose(8, 4000)),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["b", "a", None][i % 3], "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows + [(None, "no id", "a", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_mix_meets_targets_and_repeats(spark, no_docs):
    rows = [(i, " ".join(["w"] * (1 + i % 40)), "abcd"[i % 4] if i % 5 else None, "x", "y") for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs, docs.columns).select("row.*", F.struct("size", "source_size", "target", "copies", "taken").alias("m"))
    found = [(r["source"], r["doc_id"], *r["m"]) for r in mixed.collect()]
    total = sum(len(r[1].split()) for r in rows)
    targets = {r[0]: r[4] for r in found}
    assert math.isclose(sum(targets.values()), total)
    for source, target in targets.items():
        own = [r for r in found if r[0] == source]
        assert target <= 3 * own[0][3] + 1e-6 and abs(sum(r[6] for r in own) / target - 1) < 0.05
        assert all(r[6] <= 3 * r[2] for r in own)
    assert sorted(found, key=str) == sorted([(r["source"], r["doc_id"], *r["m"]) for r in mixed.collect()], key=str)
    assert mixing.repeated(mixing.mix(docs, docs.columns)).columns == docs.columns
    assert mixing.mix(no_docs, ["doc_id"]).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = sorted(itertools.product(range(8), repeat=3), key=lambda c: sharding.hilbert_place(c, 3))
    assert len({sharding.hilbert_place(c, 3) for c in cells}) == 512
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for a, b in zip(cells, cells[1:]))


def test_shards_differ_by_one_row(docs, no_docs):
    rows = docs.select("doc_id", "source", F.length("text").alias("n"))
    placed = sharding.shard_by_curve(rows, ["source", "n"], ["doc_id"], 5).collect()
    slots = {s: sorted(r["slot"] for r in placed if r["shard"] == s) for s in range(5)}
    assert sorted(map(len, slots.values())) == [2, 2, 3, 3, 3]
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sharding.shard_by_curve(no_docs.select("doc_id", "source"), ["source"], ["doc_id"], 5).count() == 0


def test_quality_ledger_counts_repeats(spark, no_docs):
    words = prose(9, 30)
    rows = [(1, " ".join(words), None, "", ""), (2, " ".join(words[:12] + words[:12] + words[12:20]), None, "", ""),
            (3, None, None, "", ""), (4, "x#y\nline one\nline one\n\n", None, "", "")]
    ledger = quality.ledger(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).select("row.doc_id", *quality.MEASURES, "failures")
    found = by_id(ledger)
    assert [found[i]["n_repeat_words"] for i in range(1, 5)] == [0, 24, 0, 0]
    assert [found[i]["n_dup_lines"] for i in range(1, 5)] == [0, 0, 0, 1]
    assert found[1]["failures"] == 0 and found[2]["failures"] == quality.rule_mask(("repeated_words",))
    removed = {r["rule"]: (r["n_failed"], r["n_rejected_by_it_alone"]) for r in quality.ablation(ledger, "base").collect()}
    assert removed == {"few_words": (2, 2), "repeated_words": (1, 1)}
    assert quality.ledger(no_docs, ["doc_id"]).count() == 0


def test_repeated_words_by_brute_force(spark):
    draw, rows, expected = random.Random(4), [], {}
    for i in range(60):
        words = [draw.choice(["a", "b", "\u00e9\U0001f600"][:1 + i % 3]) for _ in range(draw.choice([0, 3, 7, 8, 9, 15, 16, 40, 90]))]
        rows.append((i, "".join(w + draw.choice([" ", "\t", "\r\n", "\x0b "]) for w in words), None, "", ""))
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        covered = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 8)}
        expected[i] = (len(words), sum(map(len, words)), len(covered))
    ledger = quality.ledger(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).select("row.doc_id", *quality.MEASURES)
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_repeat_words"]) for r in ledger.collect()} == expected


def test_near_duplicates(docs, no_docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(1, 13)] == [1, 1, 1, 4, 5, 6, 7, 7, 9, 10, 11, 12]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 10, 11, 12]
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_links_join_groups_as_all_pairs_do():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 32, 100, dtype=np.uint32)
    sets = [np.sort(np.where(draw.random(100) < draw.choice([0.03, 0.1, 0.3]), draw.integers(0, 1 << 32, 100, dtype=np.uint32), base))
            for _ in range(40)]
    idf = np.linspace(1, 3, 1 << near_duplicates.FREQUENCY_BITS).astype(np.float32)
    near = [(i, j) for i, j in itertools.combinations(range(40), 2)
            if near_duplicates.weighted_jaccard(sets[i], sets[j], idf) >= 0.8]

    def groups(links):
        group = list(range(40))
        for i, j in links:
            group = [group[i] if g == group[j] else g for g in group]
        return [group.index(g) for g in group]

    links = near_duplicates.joining_links(sets, [str(i) for i in range(40)], idf, 0.8)
    assert near and set(map(lambda p: tuple(sorted(p)), links)) <= set(near) and groups(links) == groups(near)


def test_passages(docs, no_docs):
    found = passages.repeated_passages(docs).collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in found} == {(2, 1), (3, 1), (6, 5)}
    assert passages.repeated_passages(no_docs).count() == 0


def token_ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in texts.items()}


def test_written_sequences_give_every_document_back(spark, docs, texts, no_docs):
    path = new_work_dir(spark, "test-sequences")
    packing.pack(docs.union(docs.where("doc_id = 4")), 64).write.parquet(path)
    written, ids, found = spark.read.parquet(path), token_ids(texts), {}
    for row in written.collect():
        tokens, end = np.frombuffer(row["tokens"], "<u4"), 0
        for p in row["pieces"]:
            assert p["offset"] == end
            end += p["length"]
            found.setdefault(p["doc_id"], []).append((p["start"], tokens[p["offset"]:end].tolist()))
        assert end == row["n_tokens"] and not tokens[end:].any()
        assert len(tokens) == (64 if end & (end - 1) else end)
    found[4] = sorted(found[4])[::2]
    assert {i: sum((x for _, x in sorted(p)), []) for i, p in found.items() if i} == {i: x.tolist() for i, x in ids.items()}
    assert written.count() == written.select("sequence_id").distinct().count()
    for r in packing.placed_pieces(written).where("doc_id IS NOT NULL").collect():
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(piece) == r["ids_crc32"] and r["doc_tokens"] == len(ids[r["doc_id"]])
    assert packing.pack(no_docs).count() == 0


def test_equal_rows_spread_over_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "RESTS_PER_GROUP", 100)
    rows = spark.range(1000).select(F.lit(1).cast("long").alias("doc_id"), F.lit("").alias("text"))
    sizes = [r["n_tokens"] for r in packing.pack(rows).collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200


def test_first_fit_against_a_scan():
    lengths = sorted(np.random.default_rng(4).integers(1, 100, 300).tolist(), reverse=True)
    room, expected = [], []
    for n in lengths:
        at = next((i for i, r in enumerate(room) if r >= n), len(room))
        room += [100] * (at == len(room))
        room[at] -= n
        expected.append(at)
    assert packing.first_fit(lengths, 100) == expected


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [0, 1, 2 ** 40], list(range(0, 9000, 3)), [2 ** 63 + 1]])
def test_elias_fano_round_trip(values):
    stored = token_store.EliasFano(memoryview(token_store.EliasFano.encode(np.array(values, np.uint64))))
    assert stored.values().tolist() == values and [stored[i] for i in range(len(values))] == values


def test_token_store_round_trip(spark, docs, texts, no_docs):
    path = new_work_dir(spark, "test-tokens")
    token_store.write_tokens(docs, path)
    found, start = by_id(token_store.read_tokens(spark, path)), by_id(token_store.read_tokens(spark, path))[None]["n_tokens"]
    for i, ids in sorted(token_ids(texts).items()):
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    segment = token_store.Segment(memoryview(spark.read.parquet(path).orderBy("part", "segment").first()["data"]))
    assert segment.document(0).tolist()[-1] == 0
    token_store.write_tokens(no_docs, path + "-none")
    assert token_store.read_tokens(spark, path + "-none").count() == 0


def test_near_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(60, 8))
    x[20:40] = x[:20] + draw.normal(scale=0.12, size=(20, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(100, x[0].tolist()), (101, None), (102, [0.0] * 8), (103, [float("nan")] * 8), (104, [])]
    found = {r["vec_id"]: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x = np.vstack((x, x[:1])) / np.linalg.norm(np.vstack((x, x[:1])), axis=1)[:, None]
    near = (x @ x.T >= 0.95) & ~np.eye(61, dtype=bool)
    assert near.any() and [found[i]["n_links"] for i in [*range(60), 100]] == near.sum(axis=1).tolist()
    assert found[100]["component_id"] == found[0]["component_id"] == 0
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in range(101, 105))


def test_tagger_gradient_and_accuracy():
    draw = np.random.default_rng(6)
    tagger, x = Tagger(2, 6), draw.integers(0, 90, (400, 12))
    tags = (x > 60).astype(np.int64)
    loss, slope = tagger.gradient(x[:4], tags[:4])
    tagger.p["out"][0, 0] += 1e-5
    assert abs((tagger.gradient(x[:4], tags[:4])[0] - loss) / 1e-5 - slope["out"][0, 0]) < 1e-3
    tagger.fit(x[:300], tags[:300], steps=150)
    assert (tagger.decode(x[300:]) == tags[300:]).mean() > 0.95


def test_personal_data(spark, no_docs):
    # Made-up contact data; the card number is a well-known test number.
    text = "é mail jo.doe@mail.example.com, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (017) 555-7713."
    docs = spark.createDataFrame([(1, text, None, "a", "b"), (2, None, None, None, None), (3, "x" * 50000 + "@", None, "", "")], SCHEMA)
    spans = {r["row"]["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["spans"]]
             for r in personal_data.personal_spans(docs, ["doc_id"]).collect()}
    assert spans == {1: [("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+1 (017) 555-7713")], 2: [], 3: []}
    masked = by_id(personal_data.masked(docs))
    assert masked[1]["text"] == "é mail <email>, ip <ip> not 10.0.0.256, card <card>, call <phone>."
    assert masked[2]["text"] is None and masked[1].asDict().keys() == set(docs.columns)
    assert personal_data.masked(no_docs).count() == 0


def test_language_model_scores(spark, no_docs):
    draw = np.random.default_rng(7)
    rows = [(i, " ".join(f"{a}x {a}y" for a in draw.choice(list("ABCDEFGH"), 400)), None, "", "") for i in range(150)] + [(None, None, None, "", "")]
    found = by_id(language_model.score(spark.createDataFrame(rows, SCHEMA)))
    words = {i: re.findall(r"\S+", (t or "").lower()) + [None] for i, t, *_ in rows}
    held = {i: zlib.crc32(str("" if i is None else i).encode()) % 5 == 1 for i in words}
    count = Counter(w for i, t in words.items() if not held[i] for w in t)
    n, v = sum(count.values()), len(count)
    for i, t in words.items():
        expected = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t)
        assert math.isclose(found[i]["base_score"], expected) and found[i]["train_tokens"] == n
    unseen = [r for i, r in found.items() if held[i]]
    assert unseen and sum(r["score"] for r in unseen) > 0.9 * sum(r["base_score"] for r in unseen)
    assert language_model.score(no_docs).count() == 0
