"""Formatting of report labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stellarlake.constants import HAZARD_NO, HAZARD_YES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hazard_label(flag, yes: str = HAZARD_YES, no: str = HAZARD_NO) -> Column:
    """``yes`` when the stored flag is 1, ``no`` otherwise, NULL included."""
    return F.when(_col(flag) == 1, F.lit(yes)).otherwise(F.lit(no))


def month_text(d) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def day_text(d) -> Column:
    """``yyyy-MM-dd`` of a date."""
    return F.date_format(_col(d), "yyyy-MM-dd")
