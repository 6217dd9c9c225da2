"""Align the tokens of two tokenizers over the bytes of each text.

Where a token of each tokenizer ends at the same byte, the text can be cut; the tokens between two
cuts form a group. A stretch of a text yields a *fragment*: the tokens up to its first cut, the
groups between its cuts, and the tokens after its last one. The open ends of neighbouring fragments
join to a group, and joining is associative, so a very long text is tokenized in ranges by many tasks
and its fragments are joined in a tree.

Two ids are linked where their tokens share a group. How many documents link a pair of ids is
counted over the whole corpus: documents are kept in blocks, each block asks for the counts of its
distinct pairs, and both meet in one task.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple, Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stellarlake.llm.tokens import default_tokenizer, definition
from stellarlake.llm.words import small_parts
from stellarlake.sources.tables import read_table
from stellarlake.workspace import new_work_dir

#: Longer texts are tokenized in ranges of about this size, by several tasks.
RANGE_BYTES = 1 << 18
#: Fragments of one text that a task joins in one step of the tree.
FAN_IN = 8
BLOCK_BYTES = 4 << 20
#: Groups with more links are reduced to distinct ids before these are paired.
LISTED_LINKS = 4096
_UNIT_START = re.compile(r"(?<=\S)(?= .|\n)", re.DOTALL)


def default_piece_model() -> str:
    """The model ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def units(text: str) -> list[str]:
    """Parts of a text that starts with white space; both tokenizers start a new token before each."""
    return _UNIT_START.split(text)


class Encoders:
    """Ids of units by a byte-level tokenizer A and a piece model B, as unsigned 32-bit numbers.

    Two generations of at most ``limit`` units bound the memory.
    """

    def __init__(self, byte_level: str, pieces: bytes, limit: int = 100_000):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        if len({entry for entry in vocabulary if len(entry) == 1}) < 256:
            raise ValueError("the byte-level tokenizer lacks some bytes")
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for entry, i in vocabulary.items():
            self.a_sizes[i] = len(entry)  # a character of an entry stands for a byte
        named = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("\n" in p or re.search("[^▁]▁", p) for p in named):
            raise ValueError("a piece of the model crosses the start of a word or a new line")
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(named)]
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        #: Texts of all ids inside a group, then of all ids at the end of A's or B's part of one.
        self.a_signs = np.array([b"%d%c" % (i, end) for end in b",|" for i in range(len(self.a_sizes))], object)
        self.b_signs = np.array([b"%d%c" % (i, end) for end in b",;" for i in range(len(self.b_sizes))], object)
        self.known, self.older, self.limit = {}, {}, limit

    def learn(self, found: set[str]) -> None:
        """Encode the units of ``found`` that are new; None where B changes their bytes, as A never does."""
        if len(self.known) > self.limit:
            self.older, self.known = self.known, {}
        new = []
        for u in found.difference(self.known):
            if u in self.older:
                self.known[u] = self.older[u]
            else:
                new.append(u)
        by_a = self.a.encode_batch(new, add_special_tokens=False)
        by_b = self.b.encode([u.removeprefix(" ") for u in new], num_threads=1)
        known, b_bytes = self.known, self.b_bytes
        for u, a, b in zip(new, by_a, by_b):
            if u[0] != " ":
                b = b[1:]  # without the space that B adds
            same = b"".join([b_bytes[i] for i in b]) == u.encode()
            known[u] = (array("I", a.ids).tobytes(), array("I", b).tobytes()) if same else None

    def ids(self, found: list[str]) -> Optional[tuple[bytes, bytes]]:
        """Ids by A and by B of units that were learned, or None if the bytes of one were changed."""
        both = [self.known[u] for u in found]
        if None in both:
            return None
        return b"".join([a for a, _ in both]), b"".join([b for _, b in both])


@lru_cache(1)
def encoders(byte_level: str, pieces: bytes) -> Encoders:
    return Encoders(byte_level, pieces)


class Tokens(NamedTuple):
    """Ids of a stretch by A and B, and the byte after each token's last one."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray


def tokens(both: tuple[bytes, bytes], known: Encoders, start: int = 0) -> Tokens:
    a, b = (np.frombuffer(ids, np.uint32).astype(np.int64) for ids in both)
    return Tokens(a, start + np.cumsum(known.a_sizes[a]), b, start + np.cumsum(known.b_sizes[b]))


class Groups(NamedTuple):
    """Closed groups in order: ids of A and B with the group that each stands in."""

    a: np.ndarray
    a_group: np.ndarray
    b: np.ndarray
    b_group: np.ndarray
    n: int


def closed(found: Tokens) -> tuple[Groups, np.ndarray]:
    """Groups of tokens that start and end at cuts, and the byte at which each ends."""
    cuts = np.intersect1d(found.a_ends, found.b_ends, assume_unique=True)
    return Groups(found.a, np.searchsorted(cuts, found.a_ends), found.b,
                  np.searchsorted(cuts, found.b_ends), len(cuts)), cuts


def written(groups: Groups, known: Encoders) -> np.ndarray:
    """Text of each id with the sign after it, A's before B's in every group."""
    in_a, in_b = np.bincount(groups.a_group, minlength=groups.n), np.bincount(groups.b_group, minlength=groups.n)
    last_a = np.append(groups.a_group[1:] != groups.a_group[:-1], True)[:len(groups.a)]
    last_b = np.append(groups.b_group[1:] != groups.b_group[:-1], True)[:len(groups.b)]
    out = np.empty(len(groups.a) + len(groups.b), object)
    before_b = np.cumsum(in_b) - in_b
    out[np.arange(len(groups.a)) + before_b[groups.a_group]] = known.a_signs[groups.a + last_a * len(known.a_sizes)]
    out[np.arange(len(groups.b)) + np.cumsum(in_a)[groups.b_group]] = known.b_signs[groups.b + last_b * len(known.b_sizes)]
    return out


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with the sum of its numbers."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.add.reduceat(n[order], new) if len(new) else n


def links(groups: Groups, owner: np.ndarray, known: Encoders) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, A's id << 32 | B's id) of all token pairs within groups, and how many there are.

    ``owner`` numbers what each group belongs to.
    """
    in_a, in_b = np.bincount(groups.a_group, minlength=groups.n), np.bincount(groups.b_group, minlength=groups.n)
    large = in_a * in_b > LISTED_LINKS
    times = np.where(large, 0, in_b)[groups.a_group]
    first = (np.cumsum(in_b) - in_b)[groups.a_group]
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    size_a, size_b = len(known.a_sizes), len(known.b_sizes)
    keys = [np.repeat(owner[groups.a_group] * size_a + groups.a, times) * size_b + groups.b[np.repeat(first, times) + place]]
    n = [np.ones(len(keys[0]), np.int64)]
    for g in np.flatnonzero(large):
        a, n_a = np.unique(groups.a[groups.a_group == g], return_counts=True)
        b, n_b = np.unique(groups.b[groups.b_group == g], return_counts=True)
        keys.append(((owner[g] * size_a + a)[:, None] * size_b + b).ravel())
        n.append(np.outer(n_a, n_b).ravel())
    key, n = summed(np.concatenate(keys), np.concatenate(n))
    of, a, b = key // (size_a * size_b), key // size_b % size_a, key % size_b
    return of, a << 32 | b, n


class Fragment(NamedTuple):
    """What a stretch of a text says about its groups.

    ``head_*`` are the ids up to the first cut and ``tail_*`` those after the last one. Without a
    cut all ids are in the head. ``groups`` is the text of the groups between the cuts.
    """

    cut: bool
    head_a: bytes
    head_b: bytes
    groups: bytes
    pairs: bytes
    n: bytes
    n_groups: int
    tail_a: bytes
    tail_b: bytes


_NO_GROUPS = (b"", b"", b"", 0)


def _summary(groups: Groups, known: Encoders) -> tuple[bytes, bytes, bytes, int]:
    if not groups.n:
        return _NO_GROUPS
    _, pairs, n = links(groups, np.zeros(groups.n, np.int64), known)
    return b"".join(written(groups, known).tolist()), pairs.tobytes(), n.tobytes(), groups.n


def fragment(found: Tokens, known: Encoders) -> Fragment:
    """The fragment of a stretch that may start and end anywhere between tokens."""
    def packed(ids: np.ndarray) -> bytes:
        return ids.astype(np.uint32).tobytes()

    cuts = np.intersect1d(found.a_ends, found.b_ends, assume_unique=True)
    if not len(cuts):
        return Fragment(False, packed(found.a), packed(found.b), *_NO_GROUPS, b"", b"")
    a, b = (np.searchsorted(ends, cuts[[0, -1]], "right") for ends in (found.a_ends, found.b_ends))
    inner, _ = closed(Tokens(found.a[a[0]:a[1]], found.a_ends[a[0]:a[1]], found.b[b[0]:b[1]], found.b_ends[b[0]:b[1]]))
    return Fragment(True, packed(found.a[:a[0]]), packed(found.b[:b[0]]), *_summary(inner, known),
                    packed(found.a[a[1]:]), packed(found.b[b[1]:]))


def _one_group(a: bytes, b: bytes, known: Encoders) -> tuple[bytes, bytes, bytes, int]:
    if not a and not b:
        return _NO_GROUPS
    a, b = (np.frombuffer(ids, np.uint32).astype(np.int64) for ids in (a, b))
    return _summary(Groups(a, np.zeros(len(a), np.int64), b, np.zeros(len(b), np.int64), 1), known)


def _together(*parts: tuple[bytes, bytes, bytes, int]) -> tuple[bytes, bytes, bytes, int]:
    pairs, n = (np.frombuffer(b"".join([p[i] for p in parts]), np.int64) for i in (1, 2))
    pair, total = summed(pairs, n)
    return b"".join([p[0] for p in parts]), pair.tobytes(), total.tobytes(), sum(p[3] for p in parts)


def joined(x: Fragment, y: Fragment, known: Encoders) -> Fragment:
    """The fragment of two neighbouring stretches; an associative operation."""
    if not x.cut:
        return y._replace(head_a=x.head_a + y.head_a, head_b=x.head_b + y.head_b)
    if not y.cut:
        return x._replace(tail_a=x.tail_a + y.head_a, tail_b=x.tail_b + y.head_b)
    middle = _one_group(x.tail_a + y.head_a, x.tail_b + y.head_b, known)
    return Fragment(True, x.head_a, x.head_b, *_together(x[3:7], middle, y[3:7]), y.tail_a, y.tail_b)


def completed(whole: Fragment, known: Encoders) -> tuple[bytes, bytes, bytes, int]:
    """Groups of a whole text, whose start and end are cuts."""
    return _together(_one_group(whole.head_a, whole.head_b, known), whole[3:7])


_RESULT = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, links array<long>"


def _result(n_a: list, n_b: list, n_groups: list, groups: list, pairs: pa.Array, n: pa.Array) -> dict:
    return {"n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
            "n_groups": pa.array(n_groups, pa.int64()),
            "groups": pa.array(groups, pa.binary()).cast(pa.string()), "pairs": pairs, "links": n}


def _aligned(part: pa.RecordBatch, known: Encoders, shown: Callable[[bytes], bytes]) -> dict:
    """Result columns of whole texts, all aligned at once; ``shown`` makes the column from a text's groups."""
    texts = [units(" " + t) if t else None for t in part.column("text").to_pylist()]
    known.learn(set(chain.from_iterable(t for t in texts if t)))
    both = [known.ids(t) if t else None for t in texts]
    a_of, b_of = (np.array([len(x[i]) // 4 if x else 0 for x in both], np.int64) for i in (0, 1))
    found = tokens((b"".join([x[0] for x in both if x]), b"".join([x[1] for x in both if x])), known)
    groups, cuts = closed(found)
    ends = np.append(0, found.a_ends)[np.cumsum(a_of)]
    upto = np.searchsorted(cuts, ends, "right")  # groups in this text and the ones before it
    owner = np.repeat(np.arange(len(texts)), np.diff(upto, prepend=0))
    of, pair, n = links(groups, owner, known)
    signs = written(groups, known).tolist()
    sign_ends = np.cumsum(a_of + b_of)
    text = [shown(b"".join(signs[i - k:i])[:-1]) for i, k in zip(sign_ends.tolist(), (a_of + b_of).tolist())]
    edges = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32))
    return _result(a_of, b_of, np.diff(upto, prepend=0), text,
                   pa.ListArray.from_arrays(edges, pa.array(pair)), pa.ListArray.from_arrays(edges, pa.array(n)))


def digest(groups: bytes) -> bytes:
    """SHA-256 of the text of groups in lower-case hex; empty if there are none."""
    return sha256(groups).hexdigest().encode() if groups else b""


def _by_part(blocks: int, known: Callable[[], Encoders], shown: Callable[[bytes], bytes]) -> Callable:
    """Aligns texts and gives each about ``blocks`` bytes of them a number of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 0
        for batch in batches:
            for part in small_parts(batch, limit=1 << 20):
                number = part.column("task")[0].as_py() + size // blocks
                size += part.column("text").nbytes
                yield pa.RecordBatch.from_pydict({
                    "row": part.column("row"), "block": pa.array([number] * len(part), pa.int64()),
                    **_aligned(part, known(), shown)})
    return run


def _ranges(characters: int) -> Callable:
    """Cuts texts into ranges of ``characters`` or more, before which both tokenizers start a new token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                text, place, start, at = " " + text, 0, 0, 0
                while at < len(text):
                    end = _UNIT_START.search(text, at + characters)
                    end = end.start() if end else len(text)
                    part = text[at:end]
                    yield pa.RecordBatch.from_pydict({"key": [key], "place": [place], "start": [start], "text": [part]})
                    place, start, at = place + 1, start + len(part.encode()), end
    return run


_FRAGMENT = ("key long, place long, fits boolean, n_a long, n_b long, cut boolean, head_a binary, head_b binary, "
             "groups binary, pairs binary, n binary, n_groups long, tail_a binary, tail_b binary")


def _fragments(known: Callable[[], Encoders]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = units(row["text"])
                known().learn(set(found))
                both = known().ids(found)
                stretch = tokens(both or (b"", b""), known(), row["start"])
                yield pa.RecordBatch.from_pylist([{
                    "key": row["key"], "place": row["place"], "fits": both is not None,
                    "n_a": len(stretch.a), "n_b": len(stretch.b), **fragment(stretch, known())._asdict()}],
                    _FRAGMENT_TYPE)
    return run


_FRAGMENT_TYPE = pa.schema([
    ("key", pa.int64()), ("place", pa.int64()), ("fits", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("cut", pa.bool_()), ("head_a", pa.binary()), ("head_b", pa.binary()), ("groups", pa.binary()),
    ("pairs", pa.binary()), ("n", pa.binary()), ("n_groups", pa.int64()), ("tail_a", pa.binary()),
    ("tail_b", pa.binary())])


def _join_neighbours(known: Callable[[], Encoders]) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        first, *rest = group.sort_by("place").to_pylist()
        whole = Fragment(**{k: first[k] for k in Fragment._fields})
        for row in rest:
            whole = joined(whole, Fragment(**{k: row[k] for k in Fragment._fields}), known())
        rows = [first, *rest]
        return pa.Table.from_pylist([{
            "key": first["key"], "place": first["place"] // FAN_IN, "fits": all(r["fits"] for r in rows),
            "n_a": sum(r["n_a"] for r in rows), "n_b": sum(r["n_b"] for r in rows), **whole._asdict()}], _FRAGMENT_TYPE)
    return run


def _complete(known: Callable[[], Encoders], shown: Callable[[bytes], bytes]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                groups, pairs, n, n_groups = completed(Fragment(**{k: row[k] for k in Fragment._fields}), known()) \
                    if row["fits"] else _NO_GROUPS
                fits = row["fits"]
                yield pa.RecordBatch.from_pydict({"key": pa.array([row["key"]], pa.int64()), **_result(
                    [row["n_a"] * fits], [row["n_b"] * fits], [n_groups], [shown(groups[:-1])],
                    pa.array([np.frombuffer(pairs, np.int64)], pa.list_(pa.int64())),
                    pa.array([np.frombuffer(n, np.int64)], pa.list_(pa.int64())))})
    return run


def align(docs: DataFrame, carry: list[str], byte_level: Optional[str] = None,
          piece_model: Optional[str] = None, range_bytes: int = RANGE_BYTES,
          shown: Callable[[bytes], bytes] = bytes) -> DataFrame:
    """Groups and links of every row of ``docs`` (``text``), written to the shared working folder.

    Tokenizer A encodes a space and the text; B, which adds that space, encodes the text. Special
    tokens in texts are plain text. Returns ``row`` (a struct of the ``carry`` columns, so that they
    clash with no other name), ``block``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups`` (ids in
    the form ``a1,a2|b1;a3|b2,b3``, or what ``shown`` makes of it, such as a ``digest``), the distinct ``pairs`` (A's id << 32 | B's id) and how many
    ``links`` each has. A text that is NULL or empty, or whose bytes A or B changes, has none of
    them: zeros, an empty text and empty lists. Repeated rows count as documents of their own.

    A text's groups must fit in a task; its tokenizing is shared out from ``range_bytes`` on.
    """
    spark = docs.sparkSession
    a = definition(byte_level or default_tokenizer())
    with open(piece_model or default_piece_model(), "rb") as f:
        b = f.read()
    shared = spark.sparkContext.broadcast((a, b))  # two vocabulary files

    def known() -> Encoders:
        return encoders(*shared.value)

    rows = docs.select(F.struct(*carry).alias("row"), "text", F.monotonically_increasing_id().alias("key"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    long = rows.where(is_long).checkpoint()
    # The upper bits are the task's own, so numbers of blocks are distinct.
    task = F.col("key").bitwiseAND(F.lit(~((1 << 33) - 1)))
    path = new_work_dir(spark, "aligned")
    rows.where(~is_long).select("row", "text", task.alias("task")).mapInArrow(
        _by_part(BLOCK_BYTES, known, shown), f"row {docs.select(*carry).schema.simpleString()}, block long, {_RESULT}"
    ).write.parquet(path)
    parts = long.select("key", "text").mapInArrow(
        _ranges(range_bytes // 4), "key long, place long, start long, text string").repartition("key", "place") \
        .mapInArrow(_fragments(known), _FRAGMENT).checkpoint()
    last = parts.agg(F.max("place")).first()[0]
    while last:
        parts = parts.groupBy("key", F.floor(F.col("place") / FAN_IN)).applyInArrow(_join_neighbours(known), _FRAGMENT)
        last //= FAN_IN
    if last is not None:
        # A long text is a block of its own, with a number below those of the others.
        long.select("row", "key").join(
            parts.mapInArrow(_complete(known, shown), f"key long, {_RESULT}"), "key") \
            .withColumn("block", -1 - F.col("key")).drop("key").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def pair_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs of each block, and per pair the documents of the corpus that link it.

    The second result has ``pair``, ``count`` and ``best``: whether no other pair of the same id of
    A has a higher count.
    """
    asked = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair") \
        .agg(F.count(F.lit(1)).alias("n"))
    path = new_work_dir(aligned.sparkSession, "asked-pairs")
    asked.write.parquet(path)
    asked = aligned.sparkSession.read.parquet(path)
    counts = asked.groupBy("pair").agg(F.sum("n").alias("count")).checkpoint()
    a = F.shiftright("pair", 32)
    most = counts.groupBy(a.alias("a")).agg(F.max("count").alias("most"))
    return asked.select("block", "pair"), counts.withColumn("a", a).join(most, "a").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best"))


def _with_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    order = np.argsort(counts["pair"].to_numpy())
    pair, count, best = (counts[c].to_numpy()[order] for c in ("pair", "count", "best"))
    docs = docs.combine_chunks()
    n = docs["links"].combine_chunks().flatten().to_numpy()
    at = np.searchsorted(pair, docs["pairs"].combine_chunks().flatten().to_numpy())
    ends = np.cumsum(docs["n_pairs"].to_numpy())

    def per_document(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)

    return docs.drop_columns(["pairs", "links", "n_pairs"]) \
        .append_column("n_links", pa.array(per_document(n))) \
        .append_column("n_best", pa.array(per_document(n * best[at] if len(n) else n))) \
        .append_column("count_sum", pa.array(per_document(n * count[at] if len(n) else n)))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers align on every document, and how common its links are in the corpus."""
    aligned = align(read_table(spark, tables_dir, "documents"), ["doc_id"], shown=digest)
    asked, counts = pair_counts(aligned)
    digests = aligned.select(
        "row.doc_id", "n_a", "n_b", "n_groups",
        F.col("groups").alias("groups_sha256"),
        "block", "pairs", "links", F.size("pairs").cast("long").alias("n_pairs"))
    return digests.groupBy("block").cogroup(asked.join(counts, "pair").groupBy("block")).applyInArrow(
        _with_counts, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, block long, "
                      "n_links long, n_best long, count_sum long").drop("block")
