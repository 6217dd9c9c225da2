"""Order documents along a Hilbert curve over their metadata and cut the order into shards.

Several metadata columns are quantised to a few levels each. A cell of that grid has a place on a
Hilbert curve, which keeps cells close together that are close in every column. Rows sorted by
that place and cut into runs give shards whose minima and maxima are narrow in all the columns at
once, so a filter on any of them skips most files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.llm.ordering import with_positions
from stellarlake.llm.texts import text_crc32
from stellarlake.sources.tables import read_table


def hilbert_place(cell: tuple[int, ...], bits: int) -> int:
    """Place on the curve of a grid cell whose coordinates have ``bits`` bits each.

    From the coarsest level down, the sub-cube that holds the cell is numbered in Gray code, and
    the finer coordinates are turned into the orientation that the curve has inside it.
    """
    x, n = list(cell), len(cell)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(n):
            if x[i] >> level & 1:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[i]) & below
                x[0] ^= swap
                x[i] ^= swap
    place, parity = 0, 0
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            parity ^= x[i] >> level & 1
            place = place << 1 | parity
    return place


def _text_key(column: str, low: str | None, high: str | None) -> Column:
    """A number that orders texts between ``low`` and ``high`` by their first distinct bytes."""
    a, b = (low or "").encode(), (high or "").encode()
    same = next((i for i, (p, q) in enumerate(zip(a, b)) if p != q), min(len(a), len(b)))
    digits = F.hex(F.substring(F.encode(F.col(column), "UTF-8"), same + 1, 6))
    return F.conv(F.rpad(digits, 12, "0"), 16, 10).cast("double")


def curve_order(table: DataFrame, dimensions: list[str], bits: int = 4) -> Column:
    """Place on the curve for each row of ``table``.

    Cuts between levels are approximate quantiles, so that levels hold similar numbers of rows.
    NULL is in the lowest level. Text columns are compared by the six bytes after what all values
    have in common.
    """
    kinds = dict(table.dtypes)
    texts = [c for c in dimensions if kinds[c] == "string"]
    ends = table.agg(F.lit(0), *[f(c).alias(f"{n}_{c}") for c in texts
                                 for n, f in (("low", F.min), ("high", F.max))]).first()
    keys = [_text_key(c, ends[f"low_{c}"], ends[f"high_{c}"]) if c in texts
            else F.col(c).cast("double") for c in dimensions]
    levels = 1 << bits
    shares = [i / levels for i in range(1, levels)]
    cuts = table.agg(*[F.percentile_approx(k, shares, 10_000) for k in keys]).first()
    cell: Column = F.lit(0)
    for key, found in zip(keys, cuts):
        below = F.lit(0)
        for cut in sorted(set(found or [])):
            below = below + F.coalesce((key >= F.lit(cut)).cast("int"), F.lit(0))
        cell = cell * levels + below
    cells = len(dimensions) * bits
    places = [hilbert_place(tuple(i >> (cells - bits * (d + 1)) & (levels - 1)
                                  for d in range(len(dimensions))), bits) for i in range(1 << cells)]
    return F.element_at(F.lit(places), cell + 1)


def shard_by_curve(rows: DataFrame, dimensions: list[str], tie: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless place in the shard.

    Shards are runs of the curve order whose row counts differ by at most one. Rows in the same
    cell are ordered by the ``tie`` columns; identical rows may swap places. With fewer rows than
    shards some shards stay empty.
    """
    rows = rows.checkpoint()
    total = rows.count()
    order = [F.col("_curve"), *[F.col(c) for c in tie]]
    placed = with_positions(rows.withColumn("_curve", curve_order(rows, dimensions)), order, "_at")
    shard = F.expr(f"_at * {shards} div {max(total, 1)}")
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("_shard", shard)
            .withColumns({"shard": F.col("_shard").cast("int"), "slot": F.col("_at") - first})
            .drop("_curve", "_at", "_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, close in source, language and size."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"),
        text_crc32(F.col("text")).alias("text_crc32"))
    placed = shard_by_curve(rows, ["source", "lang", "size"], ["doc_id", "text_crc32", "size"], 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
