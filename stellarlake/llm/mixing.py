"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's target over its
source's size. The expected copies are summed along the source, one random offset is added, and
a document is taken once for each whole number that its stretch of the running sum crosses. Along
the source, documents stand by size, so short and long ones are taken in proportion and the words
taken land close to the target.

The running sum has two levels: documents are grouped into blocks by size class and a hash, a
small table holds the documents before each block, and each block is numbered on its own. A
source that holds a third of all rows is thus spread over many tasks.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellarlake.llm.ordering import with_positions
from stellarlake.llm.texts import word_count
from stellarlake.sources.tables import read_table


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   share: float = 1.0, ceiling: float = 3.0) -> DataFrame:
    """Per source key: ``source_size`` and ``target`` words.

    ``sized`` has ``key`` (text that sorts as sources do, never NULL) and ``size``. Sources in key
    order take the weights in turn. Together they get ``share`` of all words; a source gets at
    most ``ceiling`` times its size, and what it leaves goes to the others by weight.
    """
    sources = with_positions(
        sized.groupBy("key").agg(F.sum("size").alias("source_size")), [F.col("key")], "_rank")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]),
                          (F.col("_rank") % len(weights) + 1).cast("int"))
    weighted = sources.withColumn("_weight", weight)
    most = F.lit(ceiling) * F.col("source_size")
    per_weight = 0.0
    while True:
        # Sources at their ceiling for this level stay there for every higher one.
        full = most <= F.lit(per_weight) * F.col("_weight")
        left = weighted.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, most).otherwise(0.0)).alias("settled"),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("weight")).first()
        if not left.words or not left.weight:
            break
        level = (share * left.words - left.settled) / left.weight
        if level <= per_weight * (1 + 1e-12):
            break
        per_weight = level
    return weighted.select("key", "source_size",
                           F.least(most, F.lit(per_weight) * F.col("_weight")).alias("target"))


def mix(docs: DataFrame, carry: list[str], weights: tuple[float, ...] = (5.0, 2.0, 1.0),
        share: float = 1.0, ceiling: float = 3.0, seed: int = 17) -> DataFrame:
    """One row per document: how often the mix takes it.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns ``row`` (a struct of the ``carry``
    columns, so that they clash with no other name), ``size`` in words, ``source_size``,
    ``target``, ``copies`` and ``taken`` = copies * size. NULL text has size 0; NULL is a source of
    its own, sorted last; a source of size 0 has target 0 and its documents 0 copies. Identical
    rows are separate documents. An empty table gives an empty result.
    """
    # With the square root, neither the blocks of a source nor the rows of a block become many.
    salts = 1 + isqrt(docs.count()) // 16
    tie: Column = F.xxhash64("doc_id", "text")
    sized = docs.select(
        F.struct(*carry).alias("row"), word_count(F.col("text")).alias("size"),
        F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))
        .alias("key"), F.col("doc_id").alias("_id"), tie.alias("_tie")
    ).withColumn("_block", F.floor(8 * F.log2(F.col("size") + 1.0)) * salts + F.pmod("_tie", F.lit(salts)))
    blocks = sized.groupBy("key", "_block").agg(F.sum("size").alias("size"),
                                                F.count(F.lit(1)).alias("_rows")).checkpoint()
    before = Window.partitionBy("key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .drop("size", "_rows").join(source_targets(blocks, weights, share, ceiling), "key"))
    inside = Window.partitionBy("key", "_block").orderBy("size", "_id", "_tie")
    place = F.col("_start") + F.row_number().over(inside)
    rate = F.when(F.col("source_size") > 0,
                  F.least(F.lit(ceiling), F.col("target") / F.col("source_size"))).otherwise(0.0)
    offset = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1_000_000)) + 0.5) / 1_000_000
    crossed = F.floor(F.col("_rate") * F.col("_place") + F.col("_offset")) \
        - F.floor(F.col("_rate") * (F.col("_place") - 1) + F.col("_offset"))
    return (sized.join(starts, ["key", "_block"])
            .withColumns({"_place": place, "_rate": rate, "_offset": offset})
            .withColumn("copies", crossed)
            .select("row", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: the carried columns of each document, once per copy."""
    return mixed.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 5, 2, 1 takes."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs, ["doc_id"]).select("row.doc_id", "size", "source_size", "target", "taken",
                                        "copies")
