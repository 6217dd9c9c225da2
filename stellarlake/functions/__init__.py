"""Column expressions shared by the jobs: number and date parsing, time, geography, labels."""

from stellarlake.functions.numbers import (
    is_number_text, lenient_double, stripped, truncated_long,
)
from stellarlake.functions.time import (
    epoch_to_utc, fetch_time_from_name, file_name, iso_to_utc, iso_utc_date, iso_utc_date_sql,
    utc_date_of, utc_epoch_micros, utc_epoch_seconds,
)
from stellarlake.functions.geo import haversine_km, quadrant
from stellarlake.functions.labels import hazard_label, month_text, day_text
