"""Alignment of two tokenizers: fragments join to the groups of the whole text."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stellarlake.llm import alignment as al
from stellarlake.llm.tokens import default_tokenizer, definition

ODD_TEXTS = [
    "plain words", "", None, " leads and trails ", "two  spaces\n\nand lines\n", "\n", " ", "   ", "tab\tand\r\nend",
    "<|endoftext|> and <s> are text", "naïve café 日本語 🙂 ǆ", "a▁b changes", "x" * 700, "ab " * 400, "12345 67,8.9",
    "no break   wide\x1c sep", "plain words",
]


@pytest.fixture(scope="module")
def known():
    with open(al.default_piece_model(), "rb") as f:
        return al.Encoders(definition(default_tokenizer()), f.read())


def brute_force(text, known):
    """Ids of both tokenizers over the whole text, and groups found by walking along the bytes."""
    if not text:
        return [], [], []
    whole = " " + text
    a, b = known.a.encode(whole, add_special_tokens=False).ids, known.b.encode(text)
    if b"".join(known.b_bytes[i] for i in b) != whole.encode():
        return [], [], []
    ends_a, ends_b = np.cumsum(known.a_sizes[a]).tolist(), np.cumsum(known.b_sizes[b]).tolist()
    groups, before = [], 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(a, ends_a) if before < e <= cut], [i for i, e in zip(b, ends_b) if before < e <= cut]))
        before = cut
    return a, b, groups


def as_text(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


@pytest.mark.parametrize("range_bytes", [1 << 18, 40])
def test_groups_and_counts_equal_brute_force(spark, known, range_bytes):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumnRenamed("doc_id", "block") \
        .repartition(3)
    aligned = al.align(docs, ["block"], range_bytes=range_bytes)
    rows = {r.row.block: r for r in aligned.collect()}
    assert len(rows) == len(ODD_TEXTS)
    held = Counter()
    for i, text in enumerate(ODD_TEXTS):
        a, b, groups = brute_force(text, known)
        linked = Counter((x << 32) + y for g in groups for x in g[0] for y in g[1])
        held.update(linked.keys())
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (len(a), len(b), len(groups), as_text(groups)), text
        assert dict(zip(row.pairs, row.links)) == linked
    asked, counts = al.pair_counts(aligned)
    most = Counter()
    for pair, n in held.items():
        most[pair >> 32] = max(most[pair >> 32], n)
    assert {r.pair: (r["count"], r.best) for r in counts.collect()} == {p: (n, n == most[p >> 32]) for p, n in held.items()}


def test_digests_of_documents(spark, known, tmp_path):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in al.document_alignment(spark, str(tmp_path)).collect()}
    assert sorted(rows) == list(range(len(ODD_TEXTS)))
    for i, text in enumerate(ODD_TEXTS):
        groups = brute_force(text, known)[2]
        assert rows[i].groups_sha256 == (hashlib.sha256(as_text(groups).encode()).hexdigest() if groups else "")
        assert rows[i].n_links == sum(len(a) * len(b) for a, b in groups)
        assert rows[i].n_best <= rows[i].n_links <= rows[i].count_sum


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert al.document_alignment(spark, str(tmp_path)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.data())
def test_joining_is_associative_at_any_cut(known, data):
    text = data.draw(st.text("abcdefgh tion\n", min_size=1, max_size=60).filter(str.strip))
    a, b, groups = brute_force(text, known)
    ends_a, ends_b = np.cumsum(known.a_sizes[a]), np.cumsum(known.b_sizes[b])
    size = len(text.encode()) + 1
    cuts = sorted(data.draw(st.lists(st.integers(0, size), min_size=2, max_size=5)))
    parts = []
    for start, end in zip([0, *cuts], [*cuts, size]):
        in_a, in_b = (ends_a > start) & (ends_a <= end), (ends_b > start) & (ends_b <= end)
        parts.append(al.fragment(al.Tokens(np.array(a)[in_a], ends_a[in_a], np.array(b)[in_b], ends_b[in_b]), known))
    left = parts[0]
    for p in parts[1:]:
        left = al.joined(left, p, known)
    right = parts[-1]
    for p in parts[-2::-1]:
        right = al.joined(p, right, known)
    assert left == right
    found = al.completed(left, known)
    assert found[0].decode()[:-1] == as_text(groups) and found[3] == len(groups)
