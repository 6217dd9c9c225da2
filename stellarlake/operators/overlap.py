"""How many objects two months share, from small stored summaries.

A month's summary is a theta sketch of the ids it lists: a sample by hash of bounded size. Sketches
merge, so new documents are added without reading earlier ones, and adding a document twice changes
nothing. Unions and intersections of two sketches answer every pair of months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.functions import month_text
from stellarlake.operators import approaches as A
from stellarlake.streaming.state import BatchState

#: Two to this power are the hashes a sketch keeps, 512 KB at most; its standard error is 0.4%.
SKETCH_BITS = 16


def month_sketches(approach_landing: DataFrame) -> DataFrame:
    """``mes`` and the ``sketch`` of all object ids that well-formed documents list in it."""
    entries = A.feed_entries(A.feed_files(approach_landing)).where("neo_id IS NOT NULL")
    day = F.when(F.col("date_key").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("date_key", "yyyy-MM-dd"))
    return entries.select("neo_id", day.alias("day")).where("day IS NOT NULL") \
        .groupBy(month_text("day").alias("mes")).agg(F.theta_sketch_agg("neo_id", SKETCH_BITS).alias("sketch"))


def add_documents(spark: SparkSession, approach_landing: DataFrame, store: str) -> DataFrame:
    """Merge documents into the summaries at ``store``, as a new version; returns all summaries."""
    state = BatchState(spark, store)
    before, sketches = state.last_committed(), month_sketches(approach_landing)
    if before is not None:
        sketches = sketches.unionByName(state.read_batch("months", before)).groupBy("mes").agg(
            F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    version = 0 if before is None else before + 1
    state.write("months", version, sketches)
    state.commit(version)
    return state.read_batch("months", version)


def month_overlaps(summaries: DataFrame) -> DataFrame:
    """Estimated objects in either and in both of any two months."""
    months = summaries.agg(F.collect_set("mes").alias("all"))  # one text a month
    pairs = months.select(F.explode("all").alias("mes_referencia"), "all").select(
        "mes_referencia", F.explode("all").alias("outro_mes")).where("mes_referencia < outro_mes")
    for c in ("mes_referencia", "outro_mes"):
        pairs = pairs.join(summaries.select(F.col("mes").alias(c), F.col("sketch").alias(f"_{c}")), c)
    both = ("_mes_referencia", "_outro_mes")
    return pairs.select("mes_referencia", "outro_mes",
                        F.theta_sketch_estimate(F.theta_union(*both, SKETCH_BITS)).alias("either_objects"),
                        F.theta_sketch_estimate(F.theta_intersection(*both)).alias("common_objects"))
