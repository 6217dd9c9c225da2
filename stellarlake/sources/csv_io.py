"""Clean extracts as CSV text with a header, in the stored column order.

Quotes are doubled as in standard CSV, fields may span lines, NULL is an empty unquoted field
and the empty string is a quoted empty field, so ids keep leading zeros, NULL and empty text
stay apart, and texts such as ``NA`` or ``nan`` stay text. Reading back uses declared types, so
nothing is inferred and decimals keep their scale.
"""

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    # Blank-padded texts keep their blanks.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


_READ_NULL = "\u0000"


def write_extract(df: DataFrame, path: str, columns: Sequence[str], header: Sequence[str]) -> None:
    """Overwrite ``path`` with ``columns`` of ``df`` as CSV, named by ``header``."""
    out = df.select(*[F.col(c).alias(h) for c, h in zip(columns, header)])
    # An empty text is written as a quoted empty field; NULL as nothing.
    out.write.mode("overwrite").options(**_OPTIONS).option("emptyValue", '""').csv(path)


def read_extract(spark: SparkSession, path: str, schema: T.StructType,
                 header: Sequence[str]) -> DataFrame:
    """Read an extract written by ``write_extract`` back with the declared ``schema``."""
    named = T.StructType([T.StructField(h, f.dataType) for h, f in zip(header, schema.fields)])
    # An unquoted empty field is NULL and a quoted one is empty text. The reader turns an
    # unquoted empty field into ``nullValue`` and then compares the text with it, so a marker
    # that never occurs in the data keeps the quoted empty field apart.
    df = spark.read.schema(named).options(**_OPTIONS).option("nullValue", _READ_NULL) \
        .option("enforceSchema", "false").csv(path)
    return df.select(*[F.col(h).alias(f.name) for h, f in zip(header, schema.fields)])
