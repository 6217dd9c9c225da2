"""Near-duplicate documents by consistent weighted sampling.

A text is its set of five-word shingles, weighted by term frequency times inverse document
frequency. Improved consistent weighted sampling draws shingles from it so that two texts draw the
same one with the probability of their weighted Jaccard similarity. Draws are grouped into bands;
texts that agree in a whole band share a bucket and may be near copies. The similarity of such
texts is then computed exactly from their weights.

In a large group of copies the shared text is frequent and weighs little, but each copy's own edits
weigh much. Texts are therefore also near copies if their plain Jaccard similarity is high enough,
and further bands draw shingles without regard to weight, so that such texts meet.

Equal texts count as one from the start. In a bucket, every text is first compared with the one
that shares most buckets with others, the likely original of a group of copies. Where this leaves
texts of one bucket in different groups, the bucket is cut into tiles, and a task compares all texts
of a tile at once and returns only links that join groups. So no link between groups is lost, and
pairs are never listed.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellarlake.llm.graph import connected_components
from stellarlake.llm.words import SHINGLE_BITS, hashed_words, mixed, shingles, small_parts, text_bytes
from stellarlake.sources.tables import read_table

#: Document frequencies are counted by this many bits of a shingle's hash.
FREQUENCY_BITS = 18
BANDS, PLAIN_BANDS, DRAWS_PER_BAND = 20, 12, 4
SIMILARITY = 0.8
_VARIATE_BITS = 13
#: Frequencies that give every shingle the same weight.
_EQUAL = np.ones(1, np.float32)


def text_md5() -> Column:
    return F.unhex(F.md5(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))


def _weighted_parts(batch: pa.RecordBatch, distinct: bool = True) -> Iterator[tuple]:
    """Slices of the batch with their sorted (text, shingle) keys and, if distinct, counts."""
    for part in small_parts(batch):
        text, hashes = shingles(hashed_words(text_bytes(part.column("text"))))
        keys = np.sort((text.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | hashes)
        if distinct and len(keys):
            new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            yield part, keys[new], np.diff(new, append=len(keys))
        else:
            yield part, keys, None


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """ln of documents over documents with the shingle, plus 1, by the low bits of its hash.

    All documents count. The table has a fixed size: shingles that share a place share a
    frequency, which hardly matters for the frequent ones that it is there to weigh down.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for _, keys, _ in _weighted_parts(batch):
                found += np.bincount(keys & np.uint64((1 << FREQUENCY_BITS) - 1), minlength=len(found))
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["place", "n"])

    total = docs.count()
    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place") \
        .agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(1 << FREQUENCY_BITS)
    n[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return (1 + np.log((total + 1) / (np.minimum(n, total) + 1))).astype(np.float32)


@lru_cache(1)
def _variates() -> tuple[np.ndarray, ...]:
    """The random numbers of consistent sampling, by the low bits of a shingle's hash and draw."""
    draw = np.random.default_rng(2010)
    shape = (1 << _VARIATE_BITS, BANDS * DRAWS_PER_BAND)
    r, c, beta = draw.gamma(2, 1, shape), draw.gamma(2, 1, shape), draw.random(shape)
    return tuple(x.astype(np.float32) for x in (1 / r, beta, np.log(c) - r + r * beta, r))


def _drawn(keys: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """For each draw, a hash of the shingle and weight level that the text draws."""
    per_r, beta, base, r = _variates()
    best, drawn = None, None
    for a in range(0, len(keys), 4096):
        part = keys[a:a + 4096]
        row = (part >> np.uint64(FREQUENCY_BITS)).astype(np.int64) & ((1 << _VARIATE_BITS) - 1)
        level = per_r[row]
        level *= log_weights[a:a + 4096, None]
        level += beta[row]
        np.floor(level, out=level)
        value = r[row]
        value *= level
        np.subtract(base[row], value, out=value)
        least = value.min(axis=0)
        at, draw = np.nonzero(value == least)
        pick = np.empty(len(least), np.int64)
        pick[draw[::-1]] = at[::-1]
        found = mixed(part[pick] ^ (level[pick, np.arange(len(pick))].astype(np.int64).astype(np.uint64)
                                    << np.uint64(SHINGLE_BITS)))
        if best is None:
            best, drawn = least, found
        else:
            lower = least < best
            best, drawn = np.where(lower, least, best), np.where(lower, found, drawn)
    return drawn


@lru_cache(1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(1997).integers(0, 1 << 32, (2, PLAIN_BANDS * DRAWS_PER_BAND, 1), dtype=np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def _drawn_plainly(keys: np.ndarray) -> np.ndarray:
    """For each draw, the least of the text's shingles in an order of its own."""
    factor, shift = _permutations()
    low = (keys >> np.uint64(SHINGLE_BITS - 32)).astype(np.uint32)
    return np.min([(low[a:a + 4096] * factor + shift).min(axis=1) for a in range(0, len(low), 4096)],
                  axis=0).astype(np.uint64)


def _signer(weights: Callable[[], np.ndarray]):
    """Adds the bucket of each band to every document; none for texts without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = weights()
        salt = mixed(np.arange(1, BANDS + PLAIN_BANDS + 1, dtype=np.uint64))
        odd = np.arange(1, 2 * DRAWS_PER_BAND, 2, dtype=np.uint64)
        for batch in batches:
            for part, keys, counts in _weighted_parts(batch):
                text = (keys >> np.uint64(SHINGLE_BITS)).astype(np.int64)
                keys = keys & np.uint64((1 << SHINGLE_BITS) - 1)
                log_weights = np.log(counts * idf[keys & np.uint64(len(idf) - 1)]).astype(np.float32) \
                    if len(keys) else keys
                ends = np.searchsorted(text, np.arange(part.num_rows + 1))
                buckets = []
                for a, b in zip(ends, ends[1:]):
                    if b > a:
                        drawn = np.concatenate((_drawn(keys[a:b], log_weights[a:b]), _drawn_plainly(keys[a:b]))) \
                            .reshape(-1, DRAWS_PER_BAND)
                        buckets.append(mixed((drawn * odd).sum(axis=1, dtype=np.uint64) ^ salt).view(np.int64))
                    else:
                        buckets.append(None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("node"), pa.array(buckets, pa.list_(pa.int64()))],
                    ["doc_id", "node", "buckets"])
    return sign


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, keys, _ in _weighted_parts(batch, distinct=False):
            text = (keys >> np.uint64(SHINGLE_BITS)).astype(np.int64)
            ends = np.searchsorted(text, np.arange(part.num_rows + 1))
            low = keys.astype(np.uint32)
            sets = [np.sort(low[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])


def weighted_jaccard(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """Similarity of two sorted shingle lists, in which a shingle stands once per occurrence."""
    both = np.concatenate((a, b))
    side = np.repeat((1, -1), (len(a), len(b)))
    order = np.argsort(both, kind="stable")
    both, side = both[order], side[order]
    new = np.flatnonzero(np.concatenate(([True], both[1:] != both[:-1])))
    weight = idf[both[new] & np.uint32(len(idf) - 1)].astype(np.float64)
    total = np.diff(new, append=len(both))
    apart = np.abs(np.add.reduceat(side, new))
    return float((weight * (total - apart)).sum() / (weight * (total + apart)).sum())


def _similar(pairs: DataFrame, sets: DataFrame, weights: Callable[[], np.ndarray],
             similarity: float) -> DataFrame:
    """The pairs (a, b) whose weighted or plain Jaccard similarity reaches the threshold."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = weights()
        for batch in batches:
            pairs = [(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32))
                     for x, y in zip(batch.column("sa"), batch.column("sb"))]
            near = [any(weighted_jaccard(x, y, w) >= similarity for w in (idf, _EQUAL)) for x, y in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b")
            .mapInArrow(verify, f"a {kind}, b {kind}"))


def joining_links(sets: list[np.ndarray], groups: list, idf: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that together join the groups as far as all similar pairs do."""
    text = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    keys = np.concatenate(sets).astype(np.uint64)
    weight = idf[keys & np.uint64(len(idf) - 1)].astype(np.float64)
    total = np.bincount(text, weight, len(sets))
    new = np.flatnonzero(np.concatenate(([True], (np.diff(keys) != 0) | (np.diff(text) != 0))))
    occurrence = np.arange(len(keys)) - np.repeat(new, np.diff(new, append=len(keys)))
    _, column, n = np.unique(keys << np.uint64(32) | occurrence.astype(np.uint64),
                             return_inverse=True, return_counts=True)
    shared = n[column] > 1
    text, column, root = text[shared], (np.cumsum(n > 1) - 1)[column[shared]], np.sqrt(weight[shared])
    order = np.argsort(column, kind="stable")
    text, column, root = text[order], column[order], root[order]
    common = np.zeros((len(sets), len(sets)))
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        part = slice(*np.searchsorted(column, (a, a + 2048)))
        held = np.zeros((len(sets), 2048))
        held[text[part], column[part] - a] = root[part]
        common += held @ held.T
    near = common / (total[:, None] + total - common) >= similarity - 1e-9
    group = np.unique(np.array(groups, object), return_inverse=True)[1]
    links = []
    for i in np.flatnonzero(near.sum(axis=1) > 1):
        for j in np.flatnonzero(near[i] & (group != group[i])):
            if group[i] != group[j]:
                links.append((int(i), int(j)))
                group[group == group[j]] = group[i]
    return links


def _links_between_groups(members: DataFrame, sets: DataFrame, weights: Callable[[], np.ndarray],
                          similarity: float, tile: int = 512) -> DataFrame:
    """Components (a, b) that a link between two texts of one bucket joins.

    ``members`` has ``bucket``, ``node`` and ``component``. Large buckets are cut into parts of
    about ``tile`` texts, and every two parts meet in one task.
    """
    def link(texts: pa.Table) -> pa.Table:
        lists, groups = [np.frombuffer(x.as_buffer(), np.uint32) for x in texts["shingles"]], texts["component"]
        found = [link for w in (weights(), _EQUAL) for link in joining_links(lists, groups.to_pylist(), w, similarity)]
        return pa.table({"a": groups.take(pa.array([i for i, _ in found], pa.int64())),
                         "b": groups.take(pa.array([j for _, j in found], pa.int64()))})

    parts = members.groupBy("bucket").agg((1 + F.floor(F.count(F.lit(1)) / tile)).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    tiles = members.join(parts, "bucket").select(
        "bucket", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return (tiles.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .drop("own", "other").join(sets, "node").groupBy("bucket", "low", "high")
            .applyInArrow(link, "a binary, b binary"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``node``, ``component`` and ``class_id`` for every row of ``docs`` (doc_id, text).

    Documents are in one class if a chain of links joins them; a link is equal texts or a Jaccard
    similarity, weighted or plain, of at least ``similarity``. ``class_id`` is the smallest doc_id of the class
    (NULL if it has no other), ``node`` the MD5 of the text and ``component`` the class by such an MD5. NULL counts as the empty text;
    texts without words are linked only with equal ones. Texts of fewer than five words are one
    shingle. Words are compared without regard to the case of ASCII letters.
    """
    spark = docs.sparkSession
    idf = spark.sparkContext.broadcast(inverse_frequencies(docs))  # 1 MB at any size of the input
    weights = lambda: idf.value
    keyed = docs.select("doc_id", "text", text_md5().alias("node"))
    signed = keyed.mapInArrow(_signer(weights), "doc_id long, node binary, buckets array<long>").checkpoint()
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.any_value("buckets").alias("buckets"))
    member = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    member = member.join(shared, "bucket").checkpoint()
    busy = member.groupBy("node").agg(F.sum("n").alias("shares"))
    hub = member.join(busy, "node").groupBy("bucket").agg(
        F.max(F.struct("shares", "node")).getField("node").alias("hub"))
    pairs = member.join(hub, "bucket").where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")) \
        .distinct().checkpoint()
    sets = (keyed.join(nodes.join(busy, "node", "left_semi").select("node", F.col("first_id").alias("_first")), "node")
            .where(F.col("doc_id").eqNullSafe(F.col("_first"))).select("node", "text")
            .mapInArrow(_shingle_sets, "node binary, shingles binary").dropDuplicates(["node"]).checkpoint())
    links = _similar(pairs, sets, weights, similarity).checkpoint()
    groups = connected_components(links).checkpoint()

    labelled = member.select("bucket", "node").join(groups, "node", "left") \
        .select("bucket", "node", F.coalesce("component", "node").alias("component"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low != high").select("bucket")
    open_members = labelled.join(split, "bucket").checkpoint()
    merged = connected_components(_links_between_groups(open_members, sets, weights, similarity)) \
        .select(F.col("node").alias("component"), F.col("component").alias("merged"))

    named = nodes.select("node", "first_id").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node")).join(merged, "component", "left") \
        .select("node", "first_id", F.coalesce("merged", "component").alias("component")).checkpoint()
    classes = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return signed.select("doc_id", "node").join(
        named.join(classes, "component").select("node", "component", "class_id"), "node")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest doc_id.

    Classes without any doc_id, and rows that share doc_id and text, keep one of their rows, too.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first")
    kept = near_duplicate_classes(docs).groupBy("component").agg(first).select(
        F.col("first.doc_id").alias("_kept_id"), F.col("first.node").alias("_kept_node"))
    same = F.col("_node") == F.col("_kept_node")
    once = F.row_number().over(Window.partitionBy("_node").orderBy("_kept_id"))
    return (docs.withColumn("_node", text_md5()).join(kept, same & F.col("doc_id").eqNullSafe(F.col("_kept_id")))
            .withColumn("_once", once).where("_once = 1").select(*docs.columns))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document; the smallest doc_id of a class stays."""
    classes = near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))
