"""Reading the stage layouts straight from text files.

These readers take paths (files, folders or globs, on any file system Spark
reads) and apply the same rules as the readers of line tables: the file of
each line is kept for error reports.  Reading several paths at once is the
union of their lines, which is how batches of files are combined; lists are
grouped across all of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.sources import exports
from shelfrank.sources.profiles import parse_profile_lines
from shelfrank.sources.stored_text import read_matrix_lines, read_vector_lines


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """``file_name, line`` of every line of the text files under ``paths``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"),
                                         F.col("value").alias("line"))


def read_placed_lines(spark: SparkSession, paths) -> DataFrame:
    """``file_name, block, place, line`` of every line; lines end at LF, CR or CRLF.

    A large file is read in blocks by several tasks, none of which knows how many
    lines come before its own.  ``block`` is where the block begins and ``place``
    grows by one from line to line within it; ``number_lines`` turns both into
    line numbers.  Store the rows first: a second read may form other blocks.
    """
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))


def number_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows``, some of the placed ``lines``, with ``line_no`` (from 1) in place of ``block`` and ``place``.

    Counts the lines of each block and adds up the blocks before it, so only one
    row per block is sorted.
    """
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_place") + 1).alias("shift"))
    return rows.join(starts, ["file_name", "block"]).withColumn("line_no", F.col("place") + F.col("shift")).drop("block", "place", "shift")


def file_versions(spark: SparkSession, paths) -> DataFrame:
    """``path, modificationTime, length`` of the files under ``paths``, without reading them."""
    return spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")


def read_interactions(spark: SparkSession, paths, on_error: str = "raise") -> DataFrame:
    """Interaction files ``user<TAB>item<TAB>note<TAB>rating<TAB>bonus<TAB>list``.

    Lines starting with 'u' are headers.  Returns ``user_id, item_id, pref_a,
    pref_b, list_id``; a malformed line fails the job, or is left out with
    ``on_error='drop'``.
    """
    lines = read_text_lines(spark, paths).select(
        "file_name", F.lit(None).cast("long").alias("line_no"), "line")
    parsed = exports.parse_export_lines(lines, on_error=on_error, current_only=False)
    return parsed.select("user_id", "item_id", "pref_a", "pref_b", "list_id")


def read_seeds(spark: SparkSession, path, profile_id: str = "0") -> DataFrame:
    """A profile from ``item:weight`` lines: ``profile_id, item_id, seed_weight``."""
    lines = read_text_lines(spark, path).select(F.lit(profile_id).alias("profile_id"), "line")
    return parse_profile_lines(lines)


def read_list_vector_files(spark: SparkSession, paths) -> DataFrame:
    """Stored list vectors: ``file_name, list_id, position, item_id, pref``."""
    return read_vector_lines(read_text_lines(spark, paths))


def read_cooccurrence_files(spark: SparkSession, paths) -> DataFrame:
    """Stored matrix cells: ``item_a, item_b, weight`` (repeats kept)."""
    return read_matrix_lines(read_text_lines(spark, paths))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """All rows of several batches with the same columns (UNION ALL)."""
    batches = list(batches)
    out = batches[0]
    for more in batches[1:]:
        out = out.unionByName(more)
    return out
