"""Profiles: the chosen books of each reader, with a weight per book.

A profile's file holds ``item:weight`` lines.  Further ``:`` fields are
ignored; a blank line, a line without ``:``, an empty item or a weight that is
not a strict number is left out.  A book repeated in one profile keeps its
largest weight; weights are never added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.functions.numbers import strict_decimal
from shelfrank.operators.scoring import dedupe_weights


def parse_profile_lines(profile_lines: DataFrame) -> DataFrame:
    """``profile_id, item_id, seed_weight``: one row per profile and chosen book."""
    parts = F.split(F.col("line"), ":")
    parsed = profile_lines.select(
        "profile_id",
        F.when(F.size(parts) >= 2, F.get(parts, 0)).alias("item_id"),
        strict_decimal(F.get(parts, 1), schemas.SEED_WEIGHT).alias("seed_weight"),
    ).where(F.col("item_id").isNotNull() & (F.length("item_id") > 0) & F.col("seed_weight").isNotNull())
    return dedupe_weights(parsed, ["profile_id", "item_id"], "seed_weight")


def seeds_from_user_entries(entries: DataFrame, weight=5) -> DataFrame:
    """A profile per user: the distinct books of the user's entries, one weight each.

    ``entries`` must carry ``user_id``; entries without a user are left out.
    The profile id is the user id in plain decimal text.
    """
    return (entries.where(F.col("user_id").isNotNull())
            .select(F.col("user_id").cast("string").alias("profile_id"), "item_id")
            .distinct()
            .select("profile_id", "item_id", F.lit(weight).cast(schemas.SEED_WEIGHT).alias("seed_weight")))
