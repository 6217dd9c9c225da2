"""From raw documents to packed training sequences.

Every stage works on what the one before it kept, and its result is written as Parquet to the
shared working folder before the next one reads it, so a lost executor never repeats a stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.llm import mixing, near_duplicates, packing, personal_data, quality
from stellarlake.sources.tables import read_table
from stellarlake.workspace import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.ledger(docs, docs.columns).where(quality.passes()).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated(mixing.mix(docs, docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Padded training sequences, each with the documents in it."""
    return packing.pack(docs).withColumn("doc_ids", F.col("pieces.doc_id"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
