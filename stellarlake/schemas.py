"""Declared schemas of the raw documents, the landing table and the stored tables.

Every leaf of a raw document is read as text: incomplete rows are dropped before any value is
parsed, a mistyped leaf spoils only its own value, and the texts can be reported as written.
"""

from pyspark.sql import types as T

_S = T.StringType()


def _struct(*names, **nested):
    fields = [T.StructField(n, _S) for n in names]
    fields += [T.StructField(n, t) for n, t in nested.items()]
    return T.StructType(fields)


# One landed file: where it came from, when it arrived, and the whole document text.
LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", _S),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("payload", _S),
])

# Provenance fields every landed document carries.
ENVELOPE = T.StructType([
    T.StructField("_ingestion_ts", _S),
    T.StructField("_source", _S),
])

POSITION_DOCUMENT = T.StructType([
    T.StructField("timestamp", _S),
    T.StructField("iss_position", _struct("latitude", "longitude")),
    T.StructField("message", _S),
    T.StructField("_ingestion_ts", _S),
    T.StructField("_source", _S),
])

APPROACH_ELEMENT = _struct(
    "close_approach_date",
    "close_approach_date_full",
    "orbiting_body",
    relative_velocity=_struct("kilometers_per_second"),
    miss_distance=_struct("kilometers"),
)

FEED_OBJECT = _struct(
    "id",
    "name",
    "absolute_magnitude_h",
    "is_potentially_hazardous_asteroid",
    estimated_diameter=_struct(
        kilometers=_struct("estimated_diameter_min", "estimated_diameter_max")),
    close_approach_data=T.ArrayType(APPROACH_ELEMENT),
)

# Dates are keys of near_earth_objects, so it is a map; inference would make a field per date.
FEED_DOCUMENT = T.StructType([
    T.StructField("element_count", _S),
    T.StructField("near_earth_objects", T.MapType(_S, T.ArrayType(FEED_OBJECT))),
    T.StructField("_ingestion_ts", _S),
    T.StructField("_source", _S),
])

POSITIONS_TABLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp_unix", T.LongType()),
    T.StructField("timestamp_utc", T.TimestampNTZType()),
    T.StructField("latitude", T.DecimalType(10, 6)),
    T.StructField("longitude", T.DecimalType(10, 6)),
    T.StructField("hora_utc", T.IntegerType()),
    T.StructField("quadrante", _S),
    T.StructField("message", _S),
    T.StructField("ingestion_ts", _S),
    T.StructField("source", _S),
])

APPROACHES_TABLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("neo_id", _S),
    T.StructField("nome", _S),
    T.StructField("data_referencia", T.DateType()),
    T.StructField("data_aproximacao", _S),
    T.StructField("diametro_km_avg", T.DecimalType(12, 6)),
    T.StructField("velocidade_kms", T.DecimalType(12, 6)),
    T.StructField("distancia_km", T.DecimalType(20, 3)),
    T.StructField("is_perigoso", T.IntegerType()),
    T.StructField("magnitude", T.DecimalType(8, 3)),
    T.StructField("ingestion_ts", _S),
    T.StructField("source", _S),
])

POSITION_COLUMNS = [f.name for f in POSITIONS_TABLE.fields if f.name != "id"]
APPROACH_COLUMNS = [f.name for f in APPROACHES_TABLE.fields if f.name != "id"]

POSITION_KEY = ["timestamp_unix"]
APPROACH_KEY = ["neo_id", "data_referencia"]
