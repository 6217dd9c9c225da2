"""Time expressions that never depend on the session time zone.

Epochs and fetch times are UTC wall-clock values and are kept as ``timestamp_ntz``; landing
instants (``timestamp``) are converted through epoch microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_utc(seconds) -> Column:
    """UTC wall-clock time of an epoch second, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(_EPOCH_NTZ))


def utc_epoch_seconds(ntz) -> Column:
    """Epoch seconds of a ``timestamp_ntz`` holding UTC."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), _col(ntz))


def utc_epoch_micros(ts) -> Column:
    """Epoch microseconds of an instant (``timestamp``)."""
    return F.unix_micros(_col(ts))


def utc_date_of(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"


def iso_to_utc(text) -> Column:
    """UTC wall-clock time of an ISO date-time; without a zone it is UTC; NULL if it does not parse."""
    t = F.trim(_col(text))
    instant = t.try_cast("timestamp")
    return F.when(t.rlike(_ISO_TIME + "$"), t.try_cast("timestamp_ntz")).when(
        t.rlike(_ISO_TIME + r"(Z|[+-][0-9]{2}:[0-9]{2})$"),
        F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ)))


def iso_utc_date(text) -> Column:
    """UTC date of an ISO date-time text, as ``iso_to_utc`` reads it."""
    return F.to_date(iso_to_utc(text))


def iso_utc_date_sql(text: str) -> str:
    """``iso_utc_date`` of an expression in DuckDB SQL, for checking."""
    zone = "(Z|[+-][0-9]{2}:[0-9]{2})"
    iso = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
    instant = f"{text} || CASE WHEN regexp_matches({text}, '{zone}$') THEN '' ELSE 'Z' END"
    return (f"CASE WHEN regexp_full_match({text}, '{iso}{zone}?') "
            f"THEN CAST(timezone('UTC', TRY_CAST({instant} AS TIMESTAMPTZ)) AS DATE) END")


def file_name(path) -> Column:
    """Last segment of a slash-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def fetch_time_from_name(path) -> Column:
    """UTC fetch second encoded in a landed file name ``..._raw_YYYYMMDD_HHMMSS.json``."""
    stamp = F.regexp_extract(_col(path), r"_raw_([0-9]{8}_[0-9]{6})\.json$", 1)

    def part(start, length):
        return F.substring(stamp, start, length).try_cast("int")

    return F.when(stamp != "", F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2)))
