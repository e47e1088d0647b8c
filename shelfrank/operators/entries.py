"""Entries: the rows of the entry store that take part in the matrix.

An entry is one book placed on one list.  Rows with a missing or non-finite
list, book, rating or bonus are left out; repeated rows all count.  The
preference of an entry is rating + bonus, each rounded half-up to 4 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.functions.numbers import is_finite, rounded_rating


def entry_rule(df: DataFrame) -> Column:
    """True for a store row that counts as an entry."""
    return (
        F.col("list_id").isNotNull()
        & F.col("item_id").isNotNull()
        & is_finite(F.col("pref_a"))
        & is_finite(F.col("pref_b"))
    )


def with_preference(store: DataFrame, *keep: str) -> DataFrame:
    """Entries of ``store`` as ``(list_id, item_id, pref, *keep)``.

    ``keep`` names further store columns to carry along (for example
    ``user_id`` or ``added_at``).
    """
    return store.where(entry_rule(store)).select(
        "list_id",
        "item_id",
        (rounded_rating(F.col("pref_a"), schemas.RATING)
         + rounded_rating(F.col("pref_b"), schemas.RATING)).cast(schemas.PREF).alias("pref"),
        *keep,
    )


def list_vectors(entries: DataFrame) -> DataFrame:
    """One row per list: its entries as a sorted array of (item_id, pref).

    Repeated entries stay.  Elements are sorted by item_id, then pref, so the
    vector does not depend on row order.  Collecting a list is a per-list
    aggregate with a partial (map-side) step; a list is one row by definition,
    so a very long list is one long row.
    """
    return (
        entries.groupBy("list_id")
        .agg(F.sort_array(F.collect_list(F.struct("item_id", "pref"))).alias("entries"))
        .select("list_id", F.size("entries").alias("n_entries"), "entries")
    )
