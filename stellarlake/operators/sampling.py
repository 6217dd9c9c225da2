"""Stratified sampling with the same fraction from every stratum.

Each row gets a uniform number from a hash of its id and the seed, so the draw does not depend
on partitioning and the same seed gives the same sample. A row is kept when its number is below
its stratum's threshold. Thresholds start at the fraction and are tuned per stratum: one
aggregation counts, for a small grid of candidate thresholds around the fraction, how many rows
fall below each, and the candidate whose count is nearest to ``n * fraction`` is taken. Every
row of a stratum faces the same threshold, so each has the same chance of selection; no stratum
is ever sorted or gathered into one task.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_GRID = 20          # candidates on each side of the fraction
_STEP_SIGMAS = 0.25  # grid step, in standard deviations of the stratum's sample size
_MANTISSA = 1 << 52


def uniform_from_hash(id_col, seed: int):
    """A number in [0, 1) from a 64-bit hash of the id and the seed."""
    return (F.xxhash64(id_col, F.lit(seed)).bitwiseAND(F.lit(_MANTISSA - 1))
            / F.lit(float(_MANTISSA)))


def stratified_sample(df: DataFrame, stratum: str, id_column: str,
                      fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Rows of ``df`` drawn with the same fraction from every value of ``stratum`` (NULL too)."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    tagged = df.withColumn("_u", uniform_from_hash(F.col(id_column), seed))
    # Candidate j of a stratum is f + (j - _GRID) * step; step is a quarter of a standard
    # deviation of that stratum's sample size, expressed as a fraction.
    sizes = tagged.groupBy(F.col(stratum).alias("_s")).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_step", F.lit(_STEP_SIGMAS)
                    * F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("_n")))
    # One row per stratum: bounded by the number of strata, safe to broadcast.
    sized = tagged.join(F.broadcast(sizes), tagged[stratum].eqNullSafe(sizes["_s"]))
    # Smallest candidate index whose threshold lies above the row's number.
    first = F.floor((F.col("_u") - F.lit(fraction)) / F.col("_step")).cast("long") + (_GRID + 1)
    first = F.when(F.col("_step") > 0, F.greatest(F.lit(0), F.least(F.lit(2 * _GRID + 1), first))) \
        .otherwise(F.when(F.col("_u") < F.lit(fraction), 0).otherwise(2 * _GRID + 1))
    hist = sized.groupBy("_s", "_n", "_step", first.alias("_j")).agg(F.count(F.lit(1)).alias("_c"))
    grid = sizes.select("_s", "_n", "_step",
                        F.explode(F.sequence(F.lit(0), F.lit(2 * _GRID))).alias("_j"))
    h = hist.select(F.col("_s").alias("_hs"), F.col("_j").alias("_hj"), "_c")
    running = Window.partitionBy("_s").orderBy("_j").rowsBetween(Window.unboundedPreceding, 0)
    below = grid.join(h, grid["_s"].eqNullSafe(h["_hs"]) & (grid["_j"] == h["_hj"]), "left") \
        .withColumn("_below", F.sum(F.coalesce(F.col("_c"), F.lit(0))).over(running))
    target = F.col("_n") * F.lit(fraction)
    best = below.groupBy("_s").agg(F.min(F.struct(
        F.abs(F.col("_below") - target).alias("gap"),
        F.abs(F.col("_j") - F.lit(_GRID)).alias("off"),
        (F.lit(fraction) + (F.col("_j") - F.lit(_GRID)) * F.col("_step")).alias("t"),
    )).getField("t").alias("_threshold"))
    keep = tagged.join(F.broadcast(best), tagged[stratum].eqNullSafe(best["_s"])) \
        .where(F.col("_u") < F.col("_threshold"))
    return keep.select(*[tagged[c] for c in df.columns])


def expected_bound(n: int, fraction: float) -> float:
    """Allowed deviation of a stratum's sample size from ``n * fraction``."""
    return 3 * math.sqrt(n * fraction * (1 - fraction)) + 1
