"""Edge cases of the text readers: export lines, profiles, stored vectors and cells."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from shelfrank.sources.profiles import parse_profile_lines

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)


def export_df(spark, lines, file_name="f.tsv", uploaded_at=T0):
    return spark.createDataFrame([(file_name, uploaded_at, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, uploaded_at timestamp, line_no long, line string")


def test_profile_lines(spark):
    lines = ["10:2", "10:5", "20:3:extra", " 30:1", "40", "", ":5", "50:x", "60:5f", "70:NaN", "80:"]
    df = spark.createDataFrame([("p", i + 1, x) for i, x in enumerate(lines)], "profile_id string, line_no int, line string")
    got = {(r.item_id, r.seed_weight) for r in parse_profile_lines(df).collect()}
    assert got == {("10", Decimal("5")), ("20", Decimal("3")), (" 30", Decimal("1"))}


def test_numbers_end_where_the_text_ends(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.types import DecimalType

    from shelfrank.functions.numbers import strict_bigint, strict_decimal

    texts = ["4", "4\n", "5\r", "1e-50000000", "1e50000000", "0e999999999999999999999", "12e-1", "-1e-99999999999999999999"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", strict_bigint(F.col("t")), strict_decimal(F.col("t"), DecimalType(12, 4)).cast("double")).orderBy("i").collect()
    assert [r[1] for r in got] == [4, None, None, None, None, None, None, None]
    assert [r[2] for r in got] == [4.0, None, None, 0.0, None, 0.0, 1.2, 0.0]
