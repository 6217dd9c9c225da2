"""Parsing of landed documents.

A landing table has one row per landed copy of a file: ``file_path``, ``landed_at`` and the
whole ``payload``. A file can land more than once; the earliest copy is the file. Documents are
parsed with declared schemas whose leaves are all text, so that a mistyped leaf spoils only its
own value. A payload is malformed when it is empty or is not a single JSON object.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellarlake.functions import file_name
from stellarlake.schemas import ENVELOPE, FEED_DOCUMENT, POSITION_DOCUMENT

_CORRUPT = "_corrupt_record"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    # Strict JSON: no single quotes, no bare NaN or Infinity.
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _leaf_names(schema: T.DataType) -> set[str]:
    """Names of the text fields at any depth."""
    if isinstance(schema, T.ArrayType):
        return _leaf_names(schema.elementType)
    if isinstance(schema, T.MapType):
        return _leaf_names(schema.valueType)
    names = set()
    for f in schema.fields:
        names |= {f.name} if isinstance(f.dataType, T.StringType) else _leaf_names(f.dataType)
    return names


def _wrapped(payload: Column, schema: T.StructType) -> Column:
    """The payload as the only element of a list, its bare numbers quoted.

    Spark's reader stops after the first complete value, so only something that follows the
    payload shows whether it ends there. Quoted numbers keep the digits as written.
    """
    keys = "|".join(sorted(_leaf_names(schema)))
    number = rf'("(?:{keys})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])'
    return F.concat(F.lit('{"file":['), F.regexp_replace(payload, number, '$1"$2"'), F.lit('],"end":0}'))


def _is_malformed(payload: Column, wrapped: Column, parsed: Column) -> Column:
    """True unless the payload is a single JSON object.

    ``from_json`` flags a record both for broken JSON and for a leaf of an unexpected type, so
    a flagged record is checked again for plain syntax; the check runs only on flagged rows.
    """
    one = (F.size(parsed["file"]) == 1) & F.get(parsed["file"], 0).isNotNull()
    syntax = (F.json_object_keys(wrapped) == F.array(F.lit("file"), F.lit("end"))) \
        & F.json_object_keys(payload).isNotNull()
    fine = F.when(parsed[_CORRUPT].isNull(), one & parsed["end"].isNotNull()) \
        .otherwise(one & syntax)
    return ~F.coalesce(fine, F.lit(False))


def with_document(landing: DataFrame, schema: T.StructType) -> DataFrame:
    """Landed copies with ``file_name``, ``copy_hash``, the parsed ``doc`` and ``malformed``."""
    wrapper = T.StructType([T.StructField("file", T.ArrayType(schema)), T.StructField("end", T.StringType()),
                            T.StructField(_CORRUPT, T.StringType())])
    wrapped = _wrapped(F.col("payload"), schema)
    names = ["file_path", "file_name", "landed_at", "copy_hash", "payload"]
    return with_copy_identity(landing).select(
        *names, F.from_json(wrapped, wrapper, JSON_OPTIONS).alias("_parsed"),
    ).select(
        *names, F.get("_parsed.file", F.lit(0)).alias("doc"),
        _is_malformed(F.col("payload"), wrapped, F.col("_parsed")).alias("malformed"))


def with_copy_identity(landing: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``copy_hash``, which orders differing copies landed at one instant."""
    return landing.withColumns({
        "file_name": file_name(F.col("file_path")),
        "copy_hash": F.xxhash64(F.col("payload")),
    })


def earliest_copy(df: DataFrame) -> DataFrame:
    """Keep the earliest landed copy of each file.

    Works on one row per landed copy that carries ``file_path``, ``landed_at`` and
    ``copy_hash``. Copies tied on both are byte-identical (up to a 64-bit hash collision), so
    any one stands for the file. One shuffle on ``file_path`` comes before the sort: nearly every
    file has one copy, so sorting each part of the input first would drop next to nothing, and take
    memory for all the rows a task reads. The plan stays deterministic, so jobs that use the files
    twice share the shuffle.
    """
    w = Window.partitionBy("file_path").orderBy("landed_at", "copy_hash")
    return df.repartition("file_path").withColumn("_copy_rank", F.row_number().over(w)) \
        .where(F.col("_copy_rank") == 1).drop("_copy_rank")


def distinct_files(landing: DataFrame) -> DataFrame:
    """The earliest landed copy of each file, for jobs that keep whole payloads.

    Paths that landed more than once are found from the paths alone, and only their copies are
    sorted; where these few paths fit a broadcast, no other payload is shuffled.
    """
    repeated = landing.groupBy("file_path").count().where("count > 1").select("file_path")
    copies = landing.join(repeated, "file_path", "left_semi").withColumn("copy_hash", F.xxhash64("payload"))
    return landing.join(repeated, "file_path", "left_anti").unionByName(
        earliest_copy(copies).drop("copy_hash"))


def position_documents(landing: DataFrame) -> DataFrame:
    """One row per landed copy of a position file, with the document's fields as text."""
    return with_document(landing, POSITION_DOCUMENT).select(
        "file_path", "file_name", "landed_at", "copy_hash", "payload", "malformed",
        F.col("doc.timestamp").alias("timestamp"),
        F.col("doc.iss_position.latitude").alias("latitude"),
        F.col("doc.iss_position.longitude").alias("longitude"),
        F.col("doc.message").alias("message"),
        F.col("doc._ingestion_ts").alias("ingestion_ts"),
        F.col("doc._source").alias("source"),
    )


def feed_documents(landing: DataFrame) -> DataFrame:
    """One row per landed copy of a feed file, with the parsed document."""
    return with_document(landing, FEED_DOCUMENT)


def envelope_documents(landing: DataFrame) -> DataFrame:
    """One row per landed copy with the provenance fields and whether the payload is malformed.

    Only the two provenance fields are materialised, so this is the cheap view for jobs that
    treat documents as opaque files.
    """
    return with_document(landing, ENVELOPE).select(
        "file_path", "file_name", "landed_at", "copy_hash", "payload", "malformed",
        F.col("doc._ingestion_ts").alias("ingestion_ts"),
        F.col("doc._source").alias("source"),
    )
