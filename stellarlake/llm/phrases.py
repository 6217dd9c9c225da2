"""Find phrases whose words occur together more often than chance would have it.

Phrases are made of frequent words only, so these are counted first and get ids, small ones if they are
very frequent. Each
occurrence of one is then sent once, with the few words after it, to a bucket chosen by the first two
words. So all that starts alike meets in one bucket, where phrases of two words are counted, then those
of three that start with a frequent one of two, and so on up to the longest. What is sent grows with the
number of words, whatever the number of frequent phrases.

The corpus is kept in blocks of codes into each block's own list of words. Blocks send these lists with
their counts, and get back the ids of what is frequent everywhere; texts are never shuffled.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellarlake.llm.words import TextBytes, hashed_runs, mixed, small_parts, text_bytes
from stellarlake.sources.tables import read_table
from stellarlake.workspace import new_work_dir

BLOCK_WORDS = 500_000
BUCKET_WORDS = 1_000_000
#: A word is common if more than one in so many is that word. What starts with two of them may be too
#: much for one bucket.
COMMON = 64
TILE_BITS = 10
#: Tiles along each side of the square that are counted directly where they are full.
TILES = 256
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_INSIDE = ~_BREAK
_INSIDE[[9, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def stretches(texts: TextBytes, limit: int = 4 << 20) -> Iterator[TextBytes]:
    """The texts, or one long text in parts that end between two pieces."""
    data, ends = texts
    if len(data) <= 2 * limit:
        yield texts
        return
    breaks, start = np.append(np.flatnonzero(_BREAK[data]) + 1, len(data)), 0
    while start < len(data):
        stop = breaks[min(np.searchsorted(breaks, start + limit), len(breaks) - 1)]
        yield TextBytes(data[start:stop], np.clip(ends, start, stop) - start)
        start = stop


class Listed(NamedTuple):
    """Distinct values in order: a place where each occurs, its number, and every value's place here."""

    values: np.ndarray
    at: np.ndarray
    n: np.ndarray
    code: np.ndarray


def listed(values: np.ndarray) -> Listed:
    order = np.argsort(values)
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    code, first = np.empty(len(values), np.int32), np.flatnonzero(new)
    code[order] = np.cumsum(new) - 1
    return Listed(values[first], order[first], np.diff(first, append=len(values)), code)


def words(texts: TextBytes, languages: np.ndarray) -> tuple[Listed, np.ndarray, pa.Array, pa.Array]:
    """Words as hashes, whether a piece starts with each, and text index and letters of distinct ones.

    ``languages`` has a hash for each text; equal words of two languages have different hashes.
    """
    data, ends = _LOWER[texts.data], texts.ends
    inside = np.append(_INSIDE[data], False)
    cut = np.zeros(len(inside), bool)
    cut[ends] = True
    first = np.flatnonzero(inside & ~(np.append(False, inside[:-1]) & ~cut))
    if not len(first):
        return listed(np.empty(0, np.uint64)), np.empty(0, bool), pa.array([], pa.int64()), pa.array([], pa.string())
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | cut[1:]))
    text = np.searchsorted(ends, first, "right") - 1
    # A language's hash is mixed once more than a word's: "en" in "de" is not "de" in "en".
    found = listed(mixed(hashed_runs((data.astype(np.uint64) + np.uint64(1)) * inside[:-1], first)
                         + mixed(languages)[text]))
    piece = np.cumsum(_BREAK[data])[first] + text
    start, sizes = first[found.at], last[found.at] - first[found.at] + 1
    offsets = np.append(0, np.cumsum(sizes))
    letters = data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return (found, np.append(True, piece[1:] != piece[:-1]), pa.array(text[found.at]),
            pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)))


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size, number = [], 0, None

    def block() -> pa.RecordBatch:
        found, starts, languages, letters = zip(*parts)
        every = listed(np.concatenate([f.values for f in found]))
        before = np.cumsum([0, *(len(f.values) for f in found)])
        code = np.concatenate([every.code[i + f.code] for i, f in zip(before, found)])
        start = np.concatenate(starts)
        codes = np.full(len(code) + start.sum(), -1, np.int32)
        codes[np.arange(len(code)) + np.cumsum(start)] = code
        n = np.bincount(every.code, np.concatenate([f.n for f in found])).astype(np.int64)
        edges, at = pa.array([0, len(n)], pa.int32()), pa.array(every.at)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number], pa.int64()), "codes": [codes.tobytes()],
            "lang": pa.ListArray.from_arrays(edges, pa.concat_arrays(languages).take(at)),
            "word": pa.ListArray.from_arrays(edges, pa.concat_arrays(letters).take(at)),
            "n": pa.ListArray.from_arrays(edges, pa.array(n))})

    for batch in batches:
        for part in small_parts(batch):
            number = part.column("task")[0].as_py() if number is None else number
            lang = pc.fill_null(part.column("lang"), "und").dictionary_encode()
            salts = np.array([hash_text(x) for x in lang.dictionary.to_pylist()], np.uint64)
            for texts in stretches(text_bytes(part.column("text"))):
                found, start, text, letters = words(texts, salts[lang.indices.to_numpy()])
                if len(start):
                    parts.append((found, start, lang.take(text).cast(pa.string()), letters))
                    size += len(start)
                if size > BLOCK_WORDS:
                    yield block()
                    parts, size, number = [], 0, number + 1
    if size:
        yield block()


def hash_text(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint64) + np.uint64(1)
    return int(hashed_runs(np.append(data, np.uint64(0)), np.array([0]))[0])


def counted_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids with their counts, and for every pair its place among them."""
    code = np.empty(len(left), np.int32)
    lefts, rights, counts, known = [], [], [], 0
    low = np.flatnonzero((left < TILES << TILE_BITS) & (right < TILES << TILE_BITS))
    tile = ((left[low] >> TILE_BITS) * TILES + (right[low] >> TILE_BITS)).astype(np.uint16)
    order = np.argsort(tile, kind="stable")
    sizes = np.bincount(tile, minlength=TILES * TILES)
    ends, mask = np.cumsum(sizes), (1 << TILE_BITS) - 1
    thin = np.ones(len(left), bool)
    for t in np.flatnonzero(sizes >= 1 << 2 * TILE_BITS - 4).tolist():
        at = low[order[ends[t] - sizes[t]:ends[t]]]
        cell = (left[at] & mask) << TILE_BITS | right[at] & mask
        n = np.bincount(cell, minlength=1 << 2 * TILE_BITS)
        used = np.flatnonzero(n)
        n[used], count = np.arange(known, known + len(used)), n[used]
        code[at], thin[at] = n[cell], False
        lefts.append((t // TILES << TILE_BITS) + (used >> TILE_BITS))
        rights.append((t % TILES << TILE_BITS) + (used & mask))
        counts.append(count)
        known += len(used)
    rows = listed(left[thin])
    width = int(right.max()) + 1 if len(right) else 1
    cells = listed(rows.code.astype(np.int64) * width + right[thin])
    code[thin] = cells.code + known
    return (np.concatenate([*lefts, rows.values[cells.values // width]]),
            np.concatenate([*rights, cells.values % width]), np.concatenate([*counts, cells.n]), code)


def _numbering(at_least: int, parts: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """A function that counts words listed by blocks and numbers the frequent ones.

    It returns a row for each frequent word, and one for each block with the places of its frequent
    words in the block's list, and their ids.
    """

    def number(key: tuple, asked: pa.Table) -> pa.Table:
        lang, word = (asked[c].combine_chunks().dictionary_encode() for c in ("lang", "word"))
        found = listed(lang.indices.to_numpy().astype(np.int64) * len(word.dictionary) + word.indices.to_numpy())
        a = np.bincount(found.code, asked["n"].to_numpy()).astype(np.int64)
        order = np.argsort(-a, kind="stable")[:np.count_nonzero(a >= at_least)]
        ids = np.zeros(len(a), np.int32)
        ids[order] = np.arange(len(order)) * parts + key[0].as_py() + 1
        at = pa.array(found.at[order])
        words = pa.table({"lang": asked["lang"].take(at), "word": asked["word"].take(at), "a": a[order],
                          "id": ids[order]})
        block, place, ids = asked["block"].to_numpy(), asked["place"].to_numpy(), ids[found.code]
        rows = np.flatnonzero(ids)
        rows = rows[np.lexsort((place[rows], block[rows]))]
        block, place, ids = block[rows], place[rows].astype(np.int32), ids[rows]
        edges = np.flatnonzero(np.diff(block, prepend=-1, append=-1)).tolist()
        told = pa.table({"of": block[edges[:-1]], **{
            name: pa.array([x[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary())
            for name, x in (("places", place), ("ids", ids))}})
        return pa.concat_tables([told, words], promote_options="default").select(
            ["of", "places", "ids", "lang", "word", "a", "id"])

    return number


def buckets_of(windows: np.ndarray, buckets: int, common: np.ndarray) -> np.ndarray:
    """The bucket of each window, a column of word ids from 1 on that ends in zeros.

    The first two words decide. While all words so far are ``common``, the next one does, too, so
    only phrases of such words are counted in several buckets.
    """
    key, undecided = np.zeros(windows.shape[1], np.uint64), np.ones(windows.shape[1], bool)
    for i, ids in enumerate(windows):
        key = np.where(undecided | (i < 2), mixed(key + ids.astype(np.uint64)), key)
        undecided &= np.isin(ids, common)
    return (key % np.uint64(buckets)).astype(np.int64)


def _dealing(longest: int, buckets: int, common: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that deals a block's windows to buckets, from its codes and the ids of frequent words."""

    def deal(block: pa.Table, told: pa.Table) -> pa.Table:
        codes = np.frombuffer(block["codes"][0].as_buffer(), np.int32)
        names = np.zeros(codes.max(initial=-1) + 2, np.int32)  # the last one stands for code -1
        for places, ids in zip(told["places"], told["ids"]):
            names[np.frombuffer(places.as_buffer(), np.int32)] = np.frombuffer(ids.as_buffer(), np.int32)
        found = np.append(names[codes], np.zeros(longest, np.int32))
        first = np.flatnonzero((found[:-1] > 0) & (found[1:] > 0))
        windows = np.empty((longest, len(first)), np.int32)
        windows[0] = found[first]
        for i in range(1, longest):
            windows[i] = found[first + i] * (windows[i - 1] > 0)
        bucket = buckets_of(windows, buckets, common)
        order = np.argsort(bucket << 32 | windows[0])
        bucket, sent = bucket[order], _planes(windows.take(order, axis=1))
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
        return pa.table({"bucket": pa.array(bucket[edges[:-1]]), "windows": pa.array(
            [sent[:, :, a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())})

    return deal


def _planes(windows: np.ndarray) -> np.ndarray:
    """First all lowest bytes, last all highest, which are nearly all zero and compress well."""
    return windows.view(np.uint8).reshape(*windows.shape, 4).transpose(2, 0, 1)


def _windows(planes: bytes, longest: int) -> np.ndarray:
    parts = np.frombuffer(planes, np.uint8).reshape(4, longest, -1).transpose(1, 2, 0)
    return np.ascontiguousarray(parts).view(np.int32)[:, :, 0]


def starting_phrases(windows: np.ndarray, at_least: int,
                     common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of two words, of three, ... that windows start with: a column of ids each, and its count.

    Phrases of common words only, which other buckets count as well, are given however rare they are here.
    """
    first = listed(windows[0])
    words, group, at = first.values[None], first.code, np.arange(windows.shape[1])
    for ids in windows[1:]:
        more = ids[at] > 0
        at, group = at[more], group[more]
        left, right, n, code = counted_pairs(group, ids[at])
        words = np.vstack([words[:, left], right])
        kept = (n >= at_least) | np.isin(words, common).all(axis=0)
        words, more = words[:, kept], kept[code]
        at, group = at[more], (np.cumsum(kept) - 1)[code[more]]
        yield words, n[kept]


def _counting(longest: int, at_least: int, common: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """A function that counts the phrases of a bucket."""

    def count(bucket: pa.Table) -> pa.Table:
        windows = np.concatenate([_windows(x.as_buffer(), longest) for x in bucket["windows"]], axis=1)
        return pa.concat_tables(pa.table({
            "words": pa.ListArray.from_arrays(
                pa.array(np.arange(len(n) + 1) * len(words), pa.int32()), pa.array(words.T.ravel(), pa.int32())),
            "n": pa.array(n, pa.int64())}) for words, n in starting_phrases(windows, at_least, common))

    return count


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def frequent_phrases(docs: DataFrame, at_least: int = 100, longest: int = 5) -> list[DataFrame]:
    """Frequent words, then frequent phrases of two words, of three, up to ``longest``.

    ``docs`` has ``text`` and ``lang``; NULL is an empty text and the language ``und``. ASCII letters
    are lower-cased. Words are separated by spaces and tabs; phrases stay within pieces, which end at
    ``.,;:!?`` and at new lines. Each result has ``lang``, ``phrase``, ``a`` (its occurrences,
    overlapping ones included), ``n`` (all words of the language), ``heads`` and ``tails`` (occurrences
    of its first and last 1, 2, ... words), ``last`` (its last word), ``words`` (their ids), and from
    two words on ``left`` and ``right``, the ids without the last and without the first.
    """
    # The upper bits are the task's own, so numbers of blocks are distinct.
    task = F.monotonically_increasing_id().bitwiseAND(F.lit(~((1 << 33) - 1)))
    blocks = _written(docs.select(F.col("lang").cast("string").alias("lang"), "text", task.alias("task")).mapInArrow(
        _word_blocks, "block long, codes binary, lang array<string>, word array<string>, n array<long>"), "word-blocks")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("lang", "word", "n")).alias("place", "_x")) \
        .select("block", "place", "_x.*")
    parts = (blocks.agg(F.sum(F.size("word"))).first()[0] or 0) // BLOCK_WORDS + 1
    numbered = _written(asked.groupBy(F.pmod(F.xxhash64("lang", "word"), F.lit(parts)).alias("part")).applyInArrow(
        _numbering(at_least, parts),
        "of long, places binary, ids binary, lang string, word string, a long, id int"), "frequent-words")
    words = numbered.where(F.col("of").isNull())
    levels = [_written(words.join(asked.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        F.array("id").alias("words"), "lang", "a", "n", F.col("word").alias("phrase"), F.col("word").alias("last"),
        F.array("a").alias("heads"), F.array("a").alias("tails")), "phrases")]

    total = words.agg(F.sum("a")).first()[0] or 0
    buckets = total // BUCKET_WORDS + 1
    common = np.array([x.id for x in words.where(F.col("a") * COMMON > total).select("id").collect()], np.int32)
    told = numbered.where(F.col("of").isNotNull()).select("of", "places", "ids")
    dealt = blocks.select("block", "codes").groupBy("block").cogroup(told.groupBy("of")).applyInArrow(
        _dealing(longest, buckets, common), "bucket long, windows binary")
    counts = _written(
        dealt.groupBy("bucket").applyInArrow(_counting(longest, at_least, common), "words array<int>, n long")
        .groupBy("words").agg(F.sum("n").alias("a")).where(F.col("a") >= at_least), "frequent-phrases")
    for length in range(2, longest + 1):
        starts = levels[-1].select(F.col("words").alias("left"), "lang", "n", "phrase", "heads")
        ends = levels[-1].select(F.col("words").alias("right"), "last", "tails")
        found = counts.where(F.size("words") == length).withColumns({
            "left": F.slice("words", 1, length - 1), "right": F.slice("words", 2, length - 1)})
        levels.append(_written(found.join(starts, "left").join(ends, "right").select(
            "words", "left", "right", "lang", "a", "n", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
            *[F.concat(c, F.array("a")).alias(c) for c in ("heads", "tails")]), "phrases"))
    return levels


#: Every cut of a phrase: how much more often it occurs than its two parts would by chance, in
#: thousandths. Products may pass 64 bits.
_CUTS = """transform(sequence(1, size(heads) - 1), k -> named_struct(
    'score', CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(19))
             div (CAST(heads[k - 1] AS DECIMAL(19)) * CAST(tails[size(heads) - k - 1] AS DECIMAL(19))),
    'k', k, 'l', heads[k - 1], 'r', tails[size(heads) - k - 1]))"""


def scored_phrases(docs: DataFrame, at_least: int = 100, longest: int = 5) -> DataFrame:
    """Frequent phrases of two words or more: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase scores as its weakest cut into two parts, which occur ``l`` and ``r`` times. Phrases
    that occur only inside one longer phrase are left out.
    """
    _, *levels = frequent_phrases(docs, at_least, longest)
    kept = None
    for level, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            # Whatever is as frequent as a longer phrase is as frequent as one with a single word more.
            inside = longer.select(F.explode(F.array("left", "right")).alias("words"), "a").distinct()
            level = level.join(inside, ["words", "a"], "left_anti")
        rows = level.select("lang", "phrase", "a", "n", F.array_min(F.expr(_CUTS)).alias("_cut"))
        kept = rows if kept is None else kept.unionByName(rows)
    return kept.select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")


def top_phrases(scored: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language with their ``rank`` from 1."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return top_phrases(scored_phrases(read_table(spark, tables_dir, "documents")))
