"""Connected components of large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


EDGES_PER_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all ends of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node around it, then its smaller ones. Both keep the components and need about
    log(nodes) rounds, whatever the length of a chain. Minima are aggregated before the shuffle
    and joined back, so a node with very many neighbours does not fill one task. Rounds use as many
    tasks as the links need, since small graphs would otherwise drown in tiny shuffle files.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").checkpoint()
    tasks, state = 1 + edges.count() // EDGES_PER_TASK, None
    edges = edges.coalesce(tasks)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(tasks)
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks)
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u != v").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        least = edges.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        edges = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u != v").union(least.select("u", F.col("m").alias("v"))).coalesce(tasks) \
            .distinct().coalesce(tasks).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(roots.select("node", F.col("node").alias("component"))).coalesce(tasks)
