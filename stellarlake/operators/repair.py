"""Repair stored tables and log every value that changes.

An earlier text round trip left ``nan`` and empty texts where values were missing, and some derived
columns are absent or wrong. The repaired copy is written with each row's changes beside it, so one
pass over the table makes both the copy and the log.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.functions import day_text, epoch_to_utc, quadrant
from stellarlake.operators.stored import letter_ok


def _sound(text: str, otherwise: Column | None = None) -> Column:
    return F.when(F.col(text).isin("nan", ""), F.lit(None) if otherwise is None else otherwise).otherwise(F.col(text))


def position_repairs() -> dict[str, Column]:
    """The right value of every column of the positions table that a repair may change."""
    utc, letters = epoch_to_utc("timestamp_unix"), F.col("quadrante")
    fine = (F.length(letters) == 2) & letter_ok(F.substring(letters, 1, 1), F.col("latitude"), "N", "S") \
        & letter_ok(F.substring(letters, 2, 1), F.col("longitude"), "E", "W")
    return {"timestamp_utc": utc, "hora_utc": F.hour(utc),
            "quadrante": F.when(fine, letters).otherwise(quadrant("latitude", "longitude")),
            **{c: _sound(c) for c in ("message", "ingestion_ts", "source")}}


def approach_repairs() -> dict[str, Column]:
    """The right value of every column of the approaches table that a repair may change."""
    return {"data_aproximacao": _sound("data_aproximacao", day_text("data_referencia")),
            **{c: _sound(c) for c in ("nome", "ingestion_ts", "source")}}


def repair(spark: SparkSession, stored: DataFrame, repairs: dict[str, Column], path: str) -> tuple[DataFrame, DataFrame]:
    """Write a repaired copy with every row to ``path``; returns the copy and its log.

    The log has ``id``, ``column_name``, ``old_value`` and ``new_value``, as text.
    """
    right = {f"_{c}": value.cast(stored.schema[c].dataType) for c, value in repairs.items()}
    changes = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"),
            F.col(f"_{c}").cast("string").alias("new_value"))) for c in repairs]))
    stored.withColumns(right).select(
        *[F.col(f"_{c}").alias(c) if c in repairs else F.col(c) for c in stored.columns], changes.alias("_changes")
    ).write.parquet(path)
    written = spark.read.parquet(path)
    return written.drop("_changes"), written.select("id", F.explode("_changes").alias("_c")).select("id", "_c.*")


def repair_stored_tables(spark: SparkSession, positions: DataFrame, approaches: DataFrame, out_dir: str) -> DataFrame:
    """Repaired copies of both tables under ``out_dir``; returns the log of both."""
    logs = [repair(spark, stored, repairs, f"{out_dir}/{name}")[1].select(F.lit(name).alias("table"), "*")
            for name, stored, repairs in (("iss_positions", positions, position_repairs()),
                                          ("neo_objects", approaches, approach_repairs()))]
    return logs[0].unionByName(logs[1])
