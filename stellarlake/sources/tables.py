"""Locations of the named tables of a data set and helpers to read them."""

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data set folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table of a data set folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def position_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_landing")


def approach_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "approach_landing")


def stored_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "iss_positions")


def stored_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "neo_objects")
