"""Inputs and parameters shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.entries import with_preference
from shelfrank.sources.catalogue import catalogue_names
from shelfrank.sources.tables import read_table

#: the fixed profile: its id, its chosen books and the weight of each,
#: as the recommender ships them
DEFAULT_PROFILE_ID = "0"
DEFAULT_SEED_ITEMS = ("32042", "57", "23490", "19530", "2225")
DEFAULT_SEED_WEIGHT = 5

#: the book id whose name the lookup job prints
LOOKUP_ITEM_ID = "23"

#: recommendations per profile, and rows of the longer serving lists
TOP_K = 5
SERVING_K = 20


def default_seed_rows() -> list[tuple[str, str, int]]:
    """The fixed profile as ``(profile_id, item_id, weight)`` rows."""
    return [(DEFAULT_PROFILE_ID, item, DEFAULT_SEED_WEIGHT) for item in DEFAULT_SEED_ITEMS]


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry store, ``list_entries``."""
    return read_table(spark, data_dir, "list_entries")


def entries(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Entries of the store with their preference; see ``with_preference``."""
    return with_preference(store(spark, data_dir), *keep)


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per catalogue id."""
    return catalogue_names(read_table(spark, data_dir, "books")).select("item_id", "name")
