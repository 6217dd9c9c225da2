"""Pack documents into training sequences by first-fit decreasing.

Documents are tokenized and cut into full sequences and one rest. Rests are dealt to random groups
of similar size; in each group they are placed longest first, each into the first sequence with
room for it. A tournament tree over the free room finds that sequence in logarithmic time. Token
ids travel once, with their rest, to the task that writes their sequence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.llm.tokens import default_tokenizer, definition, encoder
from stellarlake.llm.words import small_parts
from stellarlake.sources.tables import read_table
from stellarlake.workspace import new_work_dir

RESTS_PER_GROUP = 8_000
_PIECE = pa.schema([(c, pa.int64()) for c in ("piece", "doc_id", "start", "length", "doc_tokens")] + [("ids", pa.binary())])
_PLACE = pa.struct([(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "offset")])
_SEQUENCE = pa.schema([("sequence_id", pa.int64()), ("tokens", pa.binary()), ("n_tokens", pa.int64()), ("pieces", pa.list_(_PLACE))])


def first_fit(lengths: list[int], room: int) -> list[int]:
    """Bin of each length, in the order given: the first bin with enough room left."""
    leaves = 1 << max(1, len(lengths) - 1).bit_length()
    most = [room] * (2 * leaves)
    bins = []
    for length in lengths:
        at = 1
        while at < leaves:
            at *= 2
            if most[at] < length:
                at += 1
        bins.append(at - leaves)
        most[at] -= length
        while at > 1:
            at //= 2
            left, right = most[2 * at], most[2 * at + 1]
            most[at] = left if left > right else right
    return bins


def _filled(rests: pa.Table, room: int) -> pa.Table:
    """The sequences that one group of rests makes up."""
    order = np.lexsort((rests["piece"].to_numpy(), -rests["length"].to_numpy()))
    rows, sequences = rests.to_pylist(), {}
    longest_first = [rows[i] for i in order]
    for row, number in zip(longest_first, first_fit([r["length"] for r in longest_first], room)):
        sequences.setdefault(number, []).append(row)
    filled = []
    for members in sequences.values():
        places, used = [], 0
        for row in members:
            places.append({"offset": used} | {c: row[c] for c in ("doc_id", "start", "length", "doc_tokens")})
            used += row["length"]
        size = room if used & (used - 1) else used
        tokens = b"".join(r["ids"] for r in members).ljust(4 * size, b"\0")
        filled.append({"sequence_id": members[0]["piece"], "tokens": tokens, "n_tokens": used, "pieces": places})
    return pa.Table.from_pylist(filled, _SEQUENCE)


def pack(docs: DataFrame, room: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Training sequences of at most ``room`` tokens that hold all ``docs`` (``doc_id``, ``text``).

    A document is its token ids and an end id; a NULL or empty text is the end id alone. Repeated
    rows are separate documents, and a NULL ``doc_id`` stays NULL. Returns per sequence

    * ``sequence_id``: unique, not gapless,
    * ``tokens``: its ids as little-endian unsigned 32-bit integers, padded with 0 to ``room`` unless
      their number is a power of two,
    * ``n_tokens``: ids before the padding,
    * ``pieces``: what it holds, in order: ``doc_id``, ``start`` and ``length`` in the document,
      ``doc_tokens`` (the document's ids) and ``offset`` in the sequence.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(definition(tokenizer or default_tokenizer()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, piece = encoder(vocabulary.value).ids, TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in small_parts(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encode(text or "")
                    for a in range(0, len(ids), 4 * room):
                        own = ids[a:a + 4 * room]
                        rows.append((piece, doc_id, a // 4, len(own) // 4, len(ids) // 4, own))
                        piece += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)], schema=_PIECE)

    path = new_work_dir(spark, "token-pieces")
    docs.select("doc_id", "text").mapInArrow(
        cut, "piece long, doc_id long, start long, length long, doc_tokens long, ids binary").write.parquet(path)
    pieces = spark.read.parquet(path)
    full, rests = pieces.where(F.col("length") == room), pieces.where(F.col("length") < room)
    groups = 1 + rests.count() // RESTS_PER_GROUP
    place = F.struct("doc_id", "start", "length", "doc_tokens", F.lit(0).cast("long").alias("offset"))
    whole = full.select(F.col("piece").alias("sequence_id"), F.col("ids").alias("tokens"),
                        F.col("length").alias("n_tokens"), F.array(place).alias("pieces"))
    return whole.unionByName(
        rests.groupBy(F.pmod(F.xxhash64("piece"), F.lit(groups))).applyInArrow(
            lambda group: _filled(group, room),
            "sequence_id long, tokens binary, n_tokens long, "
            "pieces array<struct<doc_id:long,start:long,length:long,doc_tokens:long,offset:long>>"))


def placed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of the ``sequences`` of ``pack``, with the CRC-32 of its ids as they stand there."""
    own = F.substring("tokens", (4 * F.col("p.offset") + 1).cast("int"), (4 * F.col("p.length")).cast("int"))
    return sequences.select("sequence_id", "tokens", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.start", "p.length", F.crc32(own).alias("ids_crc32"), "p.doc_tokens", "sequence_id", "p.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where all documents lie in training sequences of at most 1,024 tokens."""
    return placed_pieces(pack(read_table(spark, tables_dir, "documents")))
