"""Global rank without a single-partition window.

``rank() OVER (ORDER BY v DESC)`` with no partition plans one task over all rows. Here rows are
first counted per distinct value (partial aggregation collapses a value held by many rows), the
distinct values are split into buckets by approximate quantiles so each bucket holds a similar
number of them, a running count is taken inside each bucket, and each bucket is offset by the
total of the buckets before it. Equal values share a bucket, so ties stay exact. Rows get their
rank by an equi-join on the value; a hot value is split by adaptive skew-join handling.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_splits(values: DataFrame, column: str, buckets: int) -> list:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = values.approxQuantile(column, probs, 0.001)
    return sorted(set(c for c in cuts if c is not None))


def _bucket_of(col, splits: list):
    """Index of the bucket holding ``col``: the number of splits below or at it."""
    expr = F.lit(0)
    if not splits:
        return expr
    # A balanced chain of comparisons is a binary search over the bounded split list.
    def search(lo, hi):
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(col >= F.lit(splits[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))
    return search(0, len(splits))


def value_ranks(df: DataFrame, value: str, buckets: int = 64) -> DataFrame:
    """Per distinct value: ``greater``, the rows whose value ranks strictly above it.

    NULL ranks above every value, so NULL has ``greater`` 0 and every other value counts the
    NULL rows as greater.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    numeric = F.col(value).cast("double")
    splits = _bucket_splits(counts.where(F.col(value).isNotNull()).select(numeric.alias("_d")),
                            "_d", buckets)
    # Bucket -1 holds NULL; bucket 0 the largest values, so buckets count down from the top.
    bucketed = counts.withColumn("_b", F.when(F.col(value).isNull(), F.lit(-1)).otherwise(
        F.lit(len(splits)) - _bucket_of(numeric, splits)))
    # At most ``buckets + 1`` rows: a running total over them in one partition is bounded.
    offsets = bucketed.groupBy("_b").agg(F.sum("_n").alias("_bn")).withColumn(
        "_before", F.coalesce(F.sum("_bn").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("_b").orderBy(F.col(value).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.withColumn("_in", F.coalesce(F.sum("_n").over(within), F.lit(0))) \
        .join(F.broadcast(offsets.select("_b", "_before")), "_b") \
        .select(value, (F.col("_before") + F.col("_in")).alias("greater"))


def global_rank_desc_nulls_first(df: DataFrame, value: str, rank_name: str,
                                 buckets: int = 64) -> DataFrame:
    """Add ``rank_name``: 1 + rows with a strictly greater value, NULL counting above all."""
    ranks = value_ranks(df, value, buckets).withColumnRenamed(value, "_v")
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_v"]), "left")
    return joined.select(*[df[c] for c in df.columns],
                         (F.lit(1) + F.col("greater")).cast("int").alias(rank_name))
