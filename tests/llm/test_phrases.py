"""Phrases against a count of every phrase in plain Python."""

import re
from collections import Counter

import numpy as np

from stellarlake.llm import phrases


def brute_force(docs, at_least, longest=5, most=2000):
    n, f = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    f[lang, *words[i:i + size]] += 1
    frequent = {p: a for p, a in f.items() if a >= at_least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= f[p[0], *p[i:j]]}
    rows = []
    for (lang, *words), a in frequent.items():
        if (lang, *words) in inside:
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        rows.append((lang, " ".join(words), a, f[lang, *words[:k]], f[lang, *words[k:]], n[lang], score))
    out = []
    for lang in n:
        own = sorted((r for r in rows if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        out += [(r[0], i + 1, *r[1:]) for i, r in enumerate(own[:most])]
    return out


def odd_documents():
    """Made-up texts: few distinct words, so that phrases repeat, and odd ones."""
    draw = np.random.default_rng(3)
    names = ["of", "the", "New", "york", "ü", "city.", "is", "a,", "x-1", "Über\nall"]
    docs = [("en" if i % 3 else None, " ".join(draw.choice(names, 80, p=[.3, .2, .1, .1, .05, .05, .05, .05, .05, .05])))
            for i in range(60)]
    return docs + [("de", None), ("de", ""), ("und", " \t "), ("fr", "a a a a a a a a a"), ("fr", "a a\x0ba a!a"),
                   ("fr", "one " * 3000), ("", "no language name " * 12), ("\x00", "b\x00 b\x00 b")]


def test_phrases_equal_a_plain_count(spark):
    docs = odd_documents()
    table = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, text string, id string").repartition(3)
    for at_least, most in ((10, 2000), (2, 25)):
        found = phrases.top_phrases(phrases.scored_phrases(table, at_least), most)
        assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, at_least, most=most))
    assert phrases.top_phrases(phrases.scored_phrases(table.limit(0))).count() == 0


def test_words_named_like_languages_stay_in_their_own(spark):
    docs = [("en", "de facto de facto und so"), ("de", "en bloc en bloc und en"), (None, "en de"), ("", "a b"),
            ("\x00", "a c")]
    table = spark.createDataFrame(docs, "lang string, text string").coalesce(1)
    found = phrases.top_phrases(phrases.scored_phrases(table, 1))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, 1))


def test_phrases_from_many_buckets_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 700)
    monkeypatch.setattr(phrases, "BUCKET_WORDS", 700)
    draw = np.random.default_rng(7)
    # Made-up texts in which nearly every phrase of two words is frequent.
    docs = [("en", " ".join(f"w{i}" for i in draw.zipf(1.3, 200) % 40)) for _ in range(60)]
    table = spark.createDataFrame(docs, "lang string, text string").repartition(4)
    found = phrases.top_phrases(phrases.scored_phrases(table, 5))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, 5))


def test_only_phrases_of_common_words_are_counted_in_several_buckets():
    draw = np.random.default_rng(9)
    windows = (draw.zipf(1.2, (5, 50_000)) % 60 + 1).astype(np.int32)
    windows[3:, ::7] = 0
    common = np.arange(2, 9)
    bucket = phrases.buckets_of(windows, 50, common)
    assert len(set(bucket.tolist())) == 50
    for length in range(2, 6):
        seen = {}
        for *words, b in zip(*windows[:length].tolist(), bucket.tolist()):
            seen.setdefault(tuple(words), set()).add(b)
        assert all(len(b) == 1 for words, b in seen.items() if 0 not in words and not {*words} <= {*common.tolist()})
        assert length == 5 or len(seen[(2,) * length]) > 1


def test_full_and_thin_tiles_count_alike():
    draw = np.random.default_rng(5)
    left = np.concatenate([draw.integers(0, 300, 100_000), draw.integers(0, 1 << 40, 2000), np.full(500, 7 << 20)])
    right = np.concatenate([draw.integers(0, 300, 100_000), draw.integers(0, 3000, 2000), np.full(500, 9)])
    a, b, n, code = phrases.counted_pairs(left, right)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert (a[code] == left).all() and (b[code] == right).all()


def test_long_texts_are_cut_between_pieces():
    data = np.frombuffer(b"one two. three four, five six seven" * 50, np.uint8)
    texts = phrases.TextBytes(data, np.array([0, len(data)]))
    parts = list(phrases.stretches(texts, 100))
    assert len(parts) > 5 and (np.concatenate([p.data for p in parts]) == data).all()
    assert all(p.data[-1] in b".," for p in parts[:-1])
