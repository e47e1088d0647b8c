"""Small helpers for building inputs and comparing results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(value):
    if value is None or isinstance(value, bool):
        return value
    if isinstance(value, float):
        return Decimal(repr(value)).normalize()
    if isinstance(value, (int, Decimal)):
        return Decimal(value).normalize() if value != 0 else Decimal(0)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def rows(df):
    """A DataFrame's rows as a multiset of normalised tuples."""
    return Counter(tuple(norm(v) for v in r.asDict(recursive=True).values()) for r in df.collect())


def tuples(items):
    return Counter(tuple(norm(v) for v in r) for r in items)


def entries_df(spark, rows_):
    """Entries ``(list_id, item_id, pref)`` from Python tuples."""
    from pyspark.sql import functions as F
    return (spark.createDataFrame([(l, i, str(p)) for l, i, p in rows_], "list_id long, item_id string, p string")
            .select("list_id", "item_id", F.col("p").cast("decimal(13,4)").alias("pref")))
