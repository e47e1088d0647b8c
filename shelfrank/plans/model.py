"""Jobs over the entry store: entries, vectors, pairs, the matrix and its reports."""

from __future__ import annotations

import datetime as dt

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.config import materialize, shared_dir
from shelfrank.operators import reports
from shelfrank.operators.approx import heaviest_cells
from shelfrank.operators.factors import list_item_factors as learn_factors
from shelfrank.operators.cooccurrence import cooccurrence, item_pairs as pair_rows
from shelfrank.operators.entries import list_vectors as vectors_of, with_preference
from shelfrank.operators.neighbours import item_neighbours_top_k as neighbours_top_k, named_neighbours, normalised_neighbours
from shelfrank.plans import common
from shelfrank.sources.catalogue import catalogue_names as names_of, lookup_name
from shelfrank.sources.sinks import save_stage
from shelfrank.sources.tables import read_table

#: the recent window of the windowed matrix: the half year before the end of
#: the data, [start, end) in UTC
RECENT_START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RECENT_END = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

#: books of the neighbour lookup: the fixed profile's chosen books
NEIGHBOUR_ITEMS = common.DEFAULT_SEED_ITEMS


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the model built from ``data_dir`` is stored, under the shared folder."""
    key = xxhash.xxh64_hexdigest(data_dir.rstrip("/").encode("utf-8"))
    return "{}/shelfrank/model-{}".format(shared_dir(spark), key)


def entry_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry as ``(list_id, item_id, pref)``; invalid rows are left out."""
    return common.entries(spark, data_dir)


def list_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list's entries as one sorted vector of (item_id, pref)."""
    return vectors_of(common.entries(spark, data_dir))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of two different entry rows of every list."""
    return pair_rows(common.entries(spark, data_dir))


def cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full matrix of the entry store, not stored."""
    return cooccurrence(common.entries(spark, data_dir))


def build_cooccurrence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix of all entries and store it as the model.

    The model replaces any earlier one at the same place; it is range
    partitioned and sorted by first book, so scoring a few books reads only the
    row groups that hold them.  Returns the stored model.
    """
    path = model_dir(spark, data_dir) + "/matrix"
    return save_stage(cooccurrence_matrix(spark, data_dir), path, sort_by=["item_a", "item_b"])


def model_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts that characterise a matrix build."""
    entries = common.entries(spark, data_dir)
    return reports.model_checkpoints(entries, cooccurrence(entries))


def repeated_entries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books placed more than once in one list (the diagonal cells)."""
    return reports.repeated_entries(common.store(spark, data_dir))


def largest_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lists with the most entry pairs."""
    return reports.largest_lists(common.entries(spark, data_dir), 10)


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: entry rows, distinct lists, distinct users, preference sum."""
    return reports.item_popularity(common.entries(spark, data_dir, "user_id"))


def approx_item_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, sketched counts of distinct lists and users."""
    return reports.approx_item_counts(common.entries(spark, data_dir, "user_id"))


def recent_entries(spark: SparkSession, data_dir: str, start=RECENT_START, end=RECENT_END) -> DataFrame:
    """Entries added in ``[start, end)``; the bounds reach the scan as filters."""
    store = common.store(spark, data_dir)
    recent = store.where((F.col("added_at") >= F.lit(start)) & (F.col("added_at") < F.lit(end)))
    return with_preference(recent)


def windowed_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix of the recent half year's entries only."""
    return cooccurrence(recent_entries(spark, data_dir))


def matrix_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first book: cells, entry pairs and total weight of its row."""
    return reports.matrix_row_stats(cooccurrence(common.entries(spark, data_dir), with_pairs=True))


def neighbours_of_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix rows of the chosen books only, with full-matrix weights."""
    return cooccurrence(common.entries(spark, data_dir), source_items=NEIGHBOUR_ITEMS)


def item_neighbours_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every book, the ten other books with the heaviest cells."""
    return neighbours_top_k(cooccurrence_matrix(spark, data_dir), 10)


def item_neighbours_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every book, the ten others with the greatest cell in proportion to their own row, so that popular books don't lead every list."""
    return normalised_neighbours(materialize(cooccurrence_matrix(spark, data_dir)), 10)


def similar_books_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every catalogue book, its five strongest neighbours, both named."""
    books = read_table(spark, data_dir, "books")
    top5 = neighbours_top_k(cooccurrence_matrix(spark, data_dir), 5)
    return named_neighbours(top5, books, common.names(spark, data_dir))


def store_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file of the store: rows, repeats, lists, bad rows, time range."""
    return reports.store_load_audit(common.store(spark, data_dir))


def entries_missing_from_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books used in entries that the catalogue lacks."""
    return reports.entries_missing_from_catalogue(
        common.entries(spark, data_dir), read_table(spark, data_dir, "books"))


def catalogue_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per catalogue id, and its number of editions."""
    return names_of(read_table(spark, data_dir, "books"))


def lookup_book_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display name of book '23'; no row when the catalogue lacks it."""
    return lookup_name(read_table(spark, data_dir, "books"), common.LOOKUP_ITEM_ID)


def approx_matrix_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 heaviest cells estimated from a quarter of the lists."""
    return heaviest_cells(common.entries(spark, data_dir), fraction=0.25, top=100)


def list_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor vectors of every list and book, learned by ALS."""
    return learn_factors(common.entries(spark, data_dir))
