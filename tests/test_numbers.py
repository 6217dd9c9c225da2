"""Whole parts of number texts, against exact decimals."""

from decimal import Decimal

import pytest

from stellarlake.functions import lenient_double, truncated_long

TEXTS = ["1780272005.5\t", "\n 12 ", "1.7802720059999999999e9", "17802720059999999999e-10", "-1.99e0", "-0.5", "1e18", "9.3e18", "1e-400",
         "0.00012e6", ".5e1", "5.e2", "-.0", "000123.4e1", "0e99999999999", "1e99999999999", "9223372036854775807", "9223372036854775808",
         "-9.223372036854775808e18", "+7e0"]


@pytest.mark.parametrize("text", TEXTS)
def test_truncated_toward_zero(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(truncated_long("t").alias("n"), lenient_double("t").alias("d")).first()
    power = abs(int(text.strip().lower().partition("e")[2] or 0))
    if power > 1000:
        expected = 0 if text[0] == "0" else None
    else:
        expected = int(Decimal(text.strip()))
        expected = expected if -2 ** 63 <= expected < 2 ** 63 else None
    assert row.n == expected and row.d == float(text)
