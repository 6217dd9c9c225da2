"""Words of Arrow text batches as 64-bit hashes, computed with numpy over whole batches."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: What a byte of a text adds to the hash of its word: none is 0 but white space.
_VALUE = np.where(_SPACE, 0, _LOWER + 1).astype(np.uint8)
#: Odd multipliers by a byte's place in its word; later places use them again.
_PLACES = np.random.default_rng(20).integers(0, 1 << 63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes hashed at a time, so that what is computed for each of them stays in the processor's cache.
_BLOCK = 1 << 15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class TextBytes(NamedTuple):
    """UTF-8 bytes of consecutive texts; text i is ``data[ends[i]:ends[i + 1]]``."""

    data: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> TextBytes:
    """The bytes of a text array; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return TextBytes(data[ends[0]:ends[-1]], ends - ends[0])


def small_parts(batch: pa.RecordBatch, column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have about ``limit`` bytes, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def hashed_runs(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes that starts at ``first`` and ends before the next.

    Bytes of value 0 at the end of a run do not count.
    """
    ends = np.append(first, len(data))
    edges = [*np.searchsorted(first, np.arange(first[0], len(data), _BLOCK)).tolist(), len(first)]
    sums = np.empty(len(first), np.uint64)
    for a, b in zip(edges, edges[1:]):
        if a < b:
            place = np.arange(ends[a], ends[b], dtype=np.int64)
            place -= np.repeat(first[a:b], np.diff(ends[a:b + 1]))
            place &= len(_PLACES) - 1
            terms = _PLACES[place]
            terms *= data[ends[a]:ends[b]]
            sums[a:b] = np.add.reduceat(terms, first[a:b] - first[a])
    return mixed(sums)


class Words(NamedTuple):
    """Hashed words of consecutive texts; text i has ``hashes[ends[i]:ends[i + 1]]``.

    ``first`` and ``last`` are the places in ``TextBytes.data`` of a word's first and last byte.
    """

    hashes: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    last: np.ndarray


def hashed_words(texts: TextBytes) -> Words:
    """Words of each text, ASCII letters lower-cased."""
    data, ends = texts
    inside = np.empty(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    inside[-1] = False
    cut = np.zeros(len(data) + 1, bool)
    cut[ends] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:]
    first = np.flatnonzero(starts)
    stops = inside[:-1] & (~inside[1:] | cut[1:])
    last = np.flatnonzero(stops)
    if not len(first):
        return Words(np.empty(0, np.uint64), np.zeros(len(ends), np.int64), first, last)
    return Words(hashed_runs(_VALUE[data], first), np.searchsorted(first, ends), first, last)


#: A shingle is kept with the place of its text above these bits.
SHINGLE_BITS = 44


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Place of the text, and the hash, of every run of ``width`` words.

    Texts with fewer words have one shingle of all their words; texts without words have none.
    """
    h, ends = words.hashes, words.ends
    n = len(h)
    out = np.zeros(n, np.uint64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    left = ends[text + 1] - np.arange(n)
    for i in range(width):
        part = h[i:] * np.uint64(2 * i * 0x632BE59BD9B4E019 % (1 << 64) + 1)
        out[:n - i] += np.where(left[:n - i] > i, part, np.uint64(0)) if i else part
    whole = (left >= width) | (np.arange(n) == ends[text])
    return text[whole], mixed(out[whole]) >> np.uint64(64 - SHINGLE_BITS)
