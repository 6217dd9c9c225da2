"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of a text and ends a chunk wherever its high bits are zero. The
ends depend on the last few bytes alone, so an insertion changes the chunks around it and no
others, and a passage has the same inner chunks wherever it stands. Chunks are compared by digest;
consecutive chunks that other documents have first make up a repeated passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellarlake.llm.words import hashed_runs, small_parts, text_bytes
from stellarlake.sources.tables import read_table

_GEAR = np.random.default_rng(64).integers(0, 1 << 32, 256, dtype=np.uint32)
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[[32, *range(9, 14)]] = True
#: A chunk has this many bytes on average; ends closer to each other than LEAST_GAP count once.
CHUNK_BITS, LEAST_GAP = 5, 8
_CHUNK = "doc_id long, number int, start long, size int, words int, digest long"


def chunk_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """First byte of every chunk in texts that end at ``ends``; a text starts a chunk."""
    gear = _GEAR[data]
    for step in (1, 2, 4, 8):
        older = gear[:-step] << np.uint32(step)
        gear[step:] += older
    found = np.flatnonzero(gear >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    found = found[np.diff(found, prepend=-LEAST_GAP) >= LEAST_GAP]
    text = np.searchsorted(ends, found, side="right") - 1
    inside = (found - ends[text] >= 16) & (found < len(data))
    return np.union1d(found[inside], ends[:-1][np.diff(ends) > 0])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_parts(batch):
            data, ends = text_bytes(part.column("text"))
            if not len(data):
                continue
            starts = chunk_starts(data, ends)
            text = np.searchsorted(ends, starts, side="right") - 1
            size = np.diff(starts, append=len(data))
            first = np.searchsorted(starts, ends[text])
            words = np.add.reduceat(_STARTS_WORD[data], starts, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), pa.array((np.arange(len(starts)) - first).astype(np.int32)),
                 pa.array(starts - ends[text]), pa.array(size.astype(np.int32)), pa.array(words),
                 pa.array(hashed_runs(data.astype(np.uint64) + np.uint64(1), starts).view(np.int64))],
                ["doc_id", "number", "start", "size", "words", "digest"])


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """One row per passage of ``docs`` (``doc_id``, ``text``) that an earlier document has, too.

    Returns ``doc_id``, ``start`` and ``size`` in UTF-8 bytes, ``n_words`` and ``first_doc_id``, the
    document with the smallest id that most of the passage's chunks stand in. Its own copy is not
    listed. A passage is found without the parts of chunks at its ends, some five words each on
    average, so ``min_words`` should be about half the length that matters. Rows with one doc_id
    count as one document; rows without doc_id are left out, and NULL and empty texts have no
    passages.
    """
    chunks = docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(_chunks, _CHUNK)
    repeated = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last")) \
        .where("first_doc_id != _last").select("digest", "first_doc_id").checkpoint()
    later = chunks.join(repeated, "digest").where("doc_id != first_doc_id").drop("digest").distinct()
    run = F.col("number") - F.row_number().over(Window.partitionBy("doc_id").orderBy("number", "start", "size"))
    return (later.withColumn("_run", run).groupBy("doc_id", "_run")
            .agg(F.min("start").alias("start"), F.sum("size").alias("size"), F.sum("words").alias("n_words"),
                 F.mode("first_doc_id", deterministic=True).alias("first_doc_id"))
            .where(F.col("n_words") >= min_words).drop("_run"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the documents that repeat an earlier document."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
