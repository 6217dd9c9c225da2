"""Token ids of a corpus in compact binary segments.

A segment holds consecutive documents: their ids one after the other, in as few bytes as the
vocabulary needs, and the places where documents end. Ends and document ids only grow, so both are
Elias-Fano encoded: low bits as they are, high bits in unary, which takes about two bits a document
more than the low bits. Sampled places of the set bits (a select structure) give the end of any
document without decoding the rest.

Segments are rows of a Parquet table, so that any store that Spark writes to will do and a lost
task leaves nothing half-written. ``part`` and ``segment`` give their order.
"""

from collections.abc import Iterator
from struct import Struct
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellarlake.llm.tokens import default_tokenizer, definition, encoder
from stellarlake.llm.words import small_parts
from stellarlake.sources.tables import read_table
from stellarlake.workspace import new_work_dir

SEGMENT_BYTES = 4 << 20
SELECT_STEP = 256
#: Values, low bits of each, bytes of low bits, bytes of high bits.
_HEAD = Struct("<QBQQ")
#: Documents without id, smallest id, bytes of an id list, bytes of the end list, bytes per token id.
_SEGMENT = Struct("<QqQQB")


class EliasFano:
    """A list of unsigned 64-bit integers that never fall, in near-minimal space."""

    def __init__(self, data: memoryview):
        self.n, self.low_bits, lows, highs = _HEAD.unpack_from(data)
        a = _HEAD.size
        self.low = np.frombuffer(data[a:a + lows], np.uint8)
        self.high = np.frombuffer(data[a + lows:a + lows + highs], np.uint8)
        self.samples = np.frombuffer(data[a + lows + highs:], "<u8")

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        n = len(values)
        bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        places = np.arange(bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> places & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        unary[ones] = 1
        high = np.packbits(unary, bitorder="little")
        return _HEAD.pack(n, bits, len(low), len(high)) + low.tobytes() + high.tobytes() \
            + ones[::SELECT_STEP].astype("<u8").tobytes()

    def _with_low(self, high: np.ndarray, first: int) -> np.ndarray:
        a, b = first * self.low_bits, (first + len(high)) * self.low_bits
        bits = np.unpackbits(self.low[a // 8:b // 8 + 1], bitorder="little")[a % 8:a % 8 + b - a]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        low = (bits.reshape(len(high), self.low_bits) * weights).sum(axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return self._with_low(ones - np.arange(self.n), 0)

    def __getitem__(self, i: int) -> int:
        sample = i // SELECT_STEP
        start = int(self.samples[sample])
        stop = int(self.samples[sample + 1]) + 1 if sample + 1 < len(self.samples) else 8 * len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start // 8:stop // 8 + 1], bitorder="little")[start % 8:])
        one = start + int(ones[i - sample * SELECT_STEP])
        return int(self._with_low(np.array([one - i]), i)[0])


def encode_segment(doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
    """Documents in ascending order of id, those without id first; ids are 32-bit."""
    known = np.array([d for d in doc_ids if d is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    names = EliasFano.encode(known.astype(np.uint64) - np.int64(first).astype(np.uint64))
    ends = EliasFano.encode(np.cumsum([len(x) // 4 for x in ids]))
    tokens = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes()
    return _SEGMENT.pack(len(doc_ids) - len(known), first, len(names), len(ends), width) + names + ends + tokens


class Segment:
    """Reads one segment: ``doc_ids``, ``ends`` (Elias-Fano) and ``tokens``."""

    def __init__(self, data: memoryview):
        unnamed, first, names, ends, width = _SEGMENT.unpack_from(data)
        a = _SEGMENT.size
        known = EliasFano(data[a:a + names]).values() + np.int64(first).astype(np.uint64)
        self.doc_ids = [None] * unnamed + known.astype(np.int64).tolist()
        self.ends = EliasFano(data[a + names:a + names + ends])
        self.tokens = np.frombuffer(data[a + names + ends:], f"<u{width}")

    def document(self, i: int) -> np.ndarray:
        """Token ids of document i, found through the select structure."""
        return self.tokens[self.ends[i - 1] if i else 0:self.ends[i]]


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into segments under ``path``.

    Documents go in ascending order of doc_id, NULL first; rows with one id are ordered by a hash
    of the text. Every document ends with the end id, also an empty or NULL one.
    """
    content = definition(tokenizer or default_tokenizer())
    vocabulary = docs.sparkSession.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = encoder(vocabulary.value)
        width = 2 if found.tokenizer.get_vocab_size() <= 1 << 16 else 4
        part, number, names, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": number, "n_tokens": size // 4,
                "data": encode_segment(names, ids, width)}])

        for batch in batches:
            for rows in small_parts(batch):
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                    names.append(doc_id)
                    ids.append(found.ids(text or ""))
                    size += len(ids[-1])
                    if size >= SEGMENT_BYTES:
                        yield segment()
                        number, names, ids, size = number + 1, [], [], 0
        if names:
            yield segment()

    order = [F.col("doc_id"), F.xxhash64("text")]
    docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(encode, "part long, segment long, n_tokens long, data binary").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, data in zip(*(batch.column(c) for c in ("part", "segment", "data"))):
                segment = Segment(memoryview(data.as_buffer()))
                ends = segment.ends.values().astype(np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                tokens = segment.tokens.astype("<u4")
                sums = [crc32(tokens[a:b]) for a, b in zip(starts, ends)]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, n), pa.repeat(number, n), pa.array(segment.doc_ids, pa.int64()),
                     pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["part", "segment", "doc_id", "at", "n_tokens", "ids_crc32"])

    stored = spark.read.schema("part long, segment long, n_tokens long, data binary").parquet(path)
    sizes = stored.select("part", "segment", F.col("n_tokens").alias("n"))
    past = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(  # a row for each task that wrote
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*past)), F.lit(0)).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("segment").rowsBetween(*past))
    starts = sizes.join(parts, "part").select(
        "part", "segment", (F.col("before") + F.coalesce(inside, F.lit(0))).alias("first"))
    return (stored.select("part", "segment", "data")
            .mapInArrow(decode, "part long, segment long, doc_id long, at long, n_tokens long, ids_crc32 long")
            .join(starts, ["part", "segment"])
            .select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token segments and read back."""
    path = new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path)
    return read_tokens(spark, path)
