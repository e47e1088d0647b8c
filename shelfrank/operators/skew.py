"""Equi-joins that split hot keys across tasks.

A join on a key sends all rows of one key to one task, which then produces
``left_count * right_count`` rows for it.  When one book is in a tenth of all
lists and profiles, that single task does most of the job.  Here the work of
each key is measured first (two small aggregates, one row per key); a key
whose work exceeds ``target_rows`` is split into ``s`` salts: the right rows
of the key are spread over the salts by a hash of ``split_by``, and the left
rows of the key are copied to every salt.  Every (left, right) pair still
meets exactly once, so the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: joined rows one task may produce for one key before the key is split
DEFAULT_TARGET_ROWS = 1_000_000


def salted_join(left: DataFrame, right: DataFrame, key: str, split_by: str,
                target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Inner join of ``left`` and ``right`` on column ``key``, hot keys split.

    ``split_by`` is a column of ``right`` whose hash spreads a hot key's right
    rows over its salts.  The salt table holds one row per hot key only and is
    joined to each side; Spark broadcasts it once it has measured it small.
    """
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("_lc"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("_rc"))
    salts = (lc.join(rc, key)
             .select(key, F.least(F.ceil(F.col("_lc") * F.col("_rc") / F.lit(target_rows)),
                                  F.col("_rc")).cast("int").alias("_s"))
             .where(F.col("_s") > 1))
    l = (left.join(salts, key, "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_s"), F.lit(1)) - 1)))
         .drop("_s"))
    r = (right.join(salts, key, "left")
         .withColumn("_salt", F.pmod(F.xxhash64(split_by), F.coalesce(F.col("_s"), F.lit(1))).cast("int"))
         .drop("_s"))
    return l.join(r, [key, "_salt"]).drop("_salt")
