"""Number texts and the round trips of the stored text layouts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfrank.functions.numbers import fixed_2dp_text, java_number_text
from shelfrank.operators.entries import list_vectors

from helpers import rows


def java_text(d: Decimal) -> str:
    """Java's text of a double holding ``d``, written out by rule for the test."""
    if d == 0:
        return "0.0"
    sign = "-" if d < 0 else ""
    d = abs(d)
    if Decimal("0.001") <= d < Decimal("10000000"):
        s = format(d.normalize(), "f")
        return sign + (s if "." in s else s + ".0")
    digits = format(d.normalize(), "e")
    mant, exp = digits.split("e")
    mant = mant.rstrip("0").rstrip(".")
    if "." not in mant:
        mant += ".0"
    return "{}{}E{}".format(sign, mant, int(exp))


VALUES = ["0", "7.5", "2", "-0.25", "0.001", "0.0009", "0.00012345", "9999999.9999", "10000000",
          "12345678.1234", "-123456789012.5", "1", "100", "43.5", "0.1235", "-0.0001"]


def test_java_number_text(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "v string").select(F.col("v").cast("decimal(38,4)").alias("d"))
    got = {r.d: r.t for r in df.select("d", java_number_text(F.col("d")).alias("t")).collect()}
    for value, text in got.items():
        assert text == java_text(value), value


@pytest.mark.parametrize("value,text", [("43.5", "43.50"), ("0", "0.00"), ("-0.5", "-0.50"), ("12345678.9", "12345678.90")])
def test_fixed_two_decimals(spark, value, text):
    df = spark.createDataFrame([(value,)], "v string").select(fixed_2dp_text(F.col("v").cast("decimal(38,2)")).alias("t"))
    assert df.collect()[0].t == text
