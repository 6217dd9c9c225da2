"""First-arrival-wins deduplication.

The winner of each key is the row that is smallest in an explicit arrival order. It is found
with ``min`` over a struct that leads with the order columns, which Spark aggregates partially
before the shuffle: a key that holds a large share of the rows is reduced on the map side to one
row per partition, so no single task receives the hot key's rows.
"""

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellarlake.workspace import stored_copy


def first_wins(df: DataFrame, key: Sequence[str], order: Sequence[str],
               values: Sequence[str]) -> DataFrame:
    """One row per key: the key, the order columns and ``values`` of the first row in order."""
    carried = [c for c in list(order) + list(values) if c not in key]
    seen = set()
    carried = [c for c in carried if not (c in seen or seen.add(c))]
    best = F.min(F.struct(*[F.col(c) for c in carried])).alias("_first")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_first.{c}").alias(c) for c in carried])


def later_arrivals(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   winner_columns: Sequence[str]) -> DataFrame:
    """Rows that lose first-wins, each with the winner's ``winner_columns`` prefixed ``winner_``.

    ``df`` is computed once, though it is read for the winners and for the losers. Only keys with
    several rows are joined. Their winners are checkpointed first: both sides of the join are then
    plain shuffles, which adaptive execution can split where a key is hot.
    """
    df = stored_copy(df, "arrivals")
    named = list(dict.fromkeys(list(order) + list(winner_columns)))
    best = F.min(F.struct(*[F.col(c) for c in named])).alias("_first")
    winners = df.groupBy(*key).agg(best, F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(
        *key, *[F.col(f"_first.{c}").alias(f"winner_{c}") for c in named]).checkpoint()
    joined = df.join(winners, list(key), "inner")
    same = F.lit(True)
    for c in order:
        same = same & F.col(c).eqNullSafe(F.col(f"winner_{c}"))
    return joined.where(~same)
