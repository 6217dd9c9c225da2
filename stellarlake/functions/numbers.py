"""Lenient parsing of numeric text.

A value parses when its text is optional blanks, an optional sign, digits with an optional
fraction (or a fraction alone), an optional exponent and optional blanks. NaN, infinities,
type suffixes such as ``1.5d``, hexadecimal, empty text and words do not parse and become
NULL. Spark's own casts accept several of those, so the rule is checked explicitly first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c) -> Column:
    """True when the text parses under the lenient rule, false otherwise (NULL when absent)."""
    return _col(c).rlike(NUMBER_PATTERN)


def stripped(c) -> Column:
    """The text without blanks, tabs and line ends around it, as casts want it."""
    return F.trim(_col(c), F.lit(" \t\n\x0b\f\r"))


def lenient_double(c) -> Column:
    """The double nearest to the text, or NULL when the text does not parse."""
    c = _col(c)
    return F.when(is_number_text(c), stripped(c).try_cast("double"))


def truncated_long(c) -> Column:
    """Whole part of a numeric text, truncated toward zero; NULL if it does not parse or fit.

    Casts would round what follows the point, so the text is cut there; an exponent moves the point first.
    """
    c = _col(c)
    text = stripped(c)
    plain = F.regexp_replace(F.regexp_replace(text, r"\.[0-9]*$", ""), r"^[+-]?$", "0")
    before, after, power = (F.regexp_extract(text, r"^[+-]?([0-9]*)\.?([0-9]*)[eE](.*)$", i) for i in (1, 2, 3))
    digits = F.ltrim(F.concat(before, after), F.lit("0"))
    point = F.length(digits) - F.length(after) + power.try_cast("double")
    shifted = (F.when((digits == "") | (point <= 0), "0")
               # No long has more than 19 digits.
               .when(point <= 19, F.concat(F.regexp_extract(text, "^-?", 0), F.rpad(digits, point.cast("int"), "0"))))
    return F.when(is_number_text(c), F.when(text.rlike("[eE]"), shifted).otherwise(plain).try_cast("bigint"))
