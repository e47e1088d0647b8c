"""Scoring a matrix against the chosen books of profiles, ranking and naming.

``score[p, b] = round(sum over chosen a of weight(p, a) * W[a, b], 2)``,
rounded half-up once after the sum.  Only books reachable through a cell of a
chosen book are scored; chosen books themselves are not removed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.operators.skew import salted_join


def seeds_from_items(spark: SparkSession, items: Iterable[str], weight=5, profile_id: str = "0") -> DataFrame:
    """A profile that gives every book of ``items`` the same weight."""
    rows = [(profile_id, str(item)) for item in dict.fromkeys(items)]
    return (spark.createDataFrame(rows, "profile_id string, item_id string")
            .select("profile_id", "item_id", F.lit(weight).cast(schemas.SEED_WEIGHT).alias("seed_weight")))


def seeds_of_items(items: DataFrame, weight=5, profile_col: str = "profile_id") -> DataFrame:
    """Chosen books from a table of ``(profile, item_id)`` rows, one weight each.

    A book chosen several times by one profile is one seed; weights are never
    added.
    """
    return (items.select(F.col(profile_col).alias("profile_id"), "item_id").distinct()
            .select("profile_id", "item_id", F.lit(weight).cast(schemas.SEED_WEIGHT).alias("seed_weight")))


def dedupe_weights(df: DataFrame, keys: Iterable[str], weight: str) -> DataFrame:
    """One row per ``keys`` holding the largest ``weight``: a repeat counts once."""
    return df.groupBy(*keys).agg(F.max(weight).alias(weight))


def product(weight: Column, seed_weight: Column) -> Column:
    """``weight(p, a) * W[a, b]`` as an exact DECIMAL(38,8), for cell weights below 10^21."""
    return weight.cast(schemas.FACTOR) * seed_weight.cast(schemas.SEED_WEIGHT)


def partial_scores(matrix: DataFrame, seeds: DataFrame, small_seeds: bool = False) -> DataFrame:
    """``weight(p, a) * W[a, b]`` for every profile, chosen book a and cell.

    An inner equi-join on the first book of the matrix: chosen books without
    cells vanish.  Output: ``profile_id, seed_item, item_id, partial``.  The
    join splits hot books over several tasks (see ``salted_join``).  With
    ``small_seeds`` (a literal profile of a few books, a proven size) the seeds
    are broadcast instead: each book then meets one seed row, so no key is hot.
    """
    m = matrix.select(F.col("item_a").alias("seed_item"), F.col("item_b").alias("item_id"), "weight")
    s = seeds.select("profile_id", F.col("item_id").alias("seed_item"), "seed_weight")
    joined = m.join(F.broadcast(s), "seed_item") if small_seeds else salted_join(m, s, "seed_item", "profile_id")
    return joined.select("profile_id", "seed_item", "item_id", product(F.col("weight"), F.col("seed_weight")).alias("partial"))


def total_scores(partials: DataFrame) -> DataFrame:
    """Sum partials per profile and book, then round half-up to 2 places once."""
    return partials.groupBy("profile_id", "item_id").agg(
        F.round(F.sum("partial"), 2).cast(schemas.SCORE).alias("score"))


def score_profiles(matrix: DataFrame, seeds: DataFrame, small_seeds: bool = False) -> DataFrame:
    """Scores of every profile: ``partial_scores`` summed per book and rounded."""
    return total_scores(partial_scores(matrix, seeds, small_seeds))


def best_first(score: str = "score", item: str = "item_id"):
    """Sort order of a ranking: score descending, ties by item id (binary)."""
    return [F.col(score).desc(), F.col(item).asc()]


def top_k_per_profile(scores: DataFrame, k: int = 5, group: str = "profile_id",
                      score: str = "score", item: str = "item_id") -> DataFrame:
    """The ``k`` best rows of each group with their ``rank`` (1..k).

    A ``row_number`` window with a ``<= k`` filter: Spark limits each group to
    ``k`` rows inside every task before the shuffle, so a group with many
    rows never moves whole.
    """
    w = Window.partitionBy(group).orderBy(*best_first(score, item))
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def rank_all(scores: DataFrame, group: str = "profile_id") -> DataFrame:
    """Number every scored book of each profile from best to worst (1..n).

    The ranking of one profile is one window group; it holds at most one row
    per book of the catalogue.
    """
    w = Window.partitionBy(group).orderBy(*best_first())
    return scores.withColumn("rank", F.row_number().over(w))


def attach_names(recs: DataFrame, names: DataFrame, item: str = "item_id", name: str = "name") -> DataFrame:
    """Add the display name of each book; an id missing from ``names`` gets NULL.

    ``names`` must hold one row per id (see ``catalogue_names``).
    """
    n = names.select(F.col("item_id").alias(item), F.col("name").alias(name))
    return recs.join(n, item, "left")


def recommend(matrix: DataFrame, seeds: DataFrame, names: DataFrame | None = None, k: int = 5,
              small_seeds: bool = False) -> DataFrame:
    """Named top ``k`` of every profile: ``profile_id, rank, item_id, score, name``.

    One lazy plan: partial scores, totals, a per-profile top-k window and a
    left join with the catalogue names of the few surviving rows.
    """
    top = top_k_per_profile(score_profiles(matrix, seeds, small_seeds), k)
    if names is None:
        top = top.withColumn("name", F.lit(None).cast("string"))
    else:
        top = attach_names(top, names)
    return top.select("profile_id", "rank", "item_id", "score", "name")


def score_literal_profiles(entries: DataFrame, seed_rows) -> DataFrame:
    """Scores of a few literal profiles straight from the entries, without
    building any matrix row.

    ``seed_rows`` is a short Python list of ``(profile_id, item_id, weight)``.
    Summing ``W[a, b]`` over the chosen books regroups by list:

        score[p, b] = sum over lists L of s_L(b) * (c_{p,L} - w_{p,b})

    with ``c_{p,L}`` the sum of the chosen weights over the entries of ``L``
    and ``w_{p,b}`` the weight of ``b`` when ``b`` is itself chosen.  So each
    entry contributes ``pref * (c_{p,L} - w_{p,b})`` and no pair is formed: the
    work is linear in the entries of the lists that hold a chosen book.  A
    book is scored when some list pairs it with a chosen entry other than
    itself, exactly the cells of the matrix.  The chosen ids reach the Parquet
    scan as a pushed ``IN`` filter.
    """
    spark = entries.sparkSession
    rows = [(str(p), str(i), str(w)) for p, i, w in seed_rows]
    seeds = (spark.createDataFrame(rows, "profile_id string, item_id string, w string")
             .groupBy("profile_id", "item_id")
             .agg(F.max(F.col("w").cast(schemas.SEED_WEIGHT)).alias("sw")))
    items = sorted({r[1] for r in rows})
    chosen = entries.where(F.col("item_id").isin(items)).join(F.broadcast(seeds), "item_id")
    per_list = chosen.groupBy("profile_id", "list_id").agg(
        F.sum("sw").alias("c"), F.count(F.lit(1)).alias("m"))
    in_lists = entries.join(per_list, "list_id")
    marked = in_lists.join(F.broadcast(seeds), ["profile_id", "item_id"], "left")
    own = F.coalesce(F.col("sw"), F.lit(0).cast(schemas.SEED_WEIGHT))
    is_chosen = F.when(F.col("sw").isNotNull(), 1).otherwise(0)
    totals = marked.groupBy("profile_id", "item_id").agg(
        F.sum((F.col("pref") * (F.col("c") - own)).cast(schemas.PARTIAL)).alias("total"),
        F.max(F.col("m") - is_chosen).alias("pairs"))
    return totals.where(F.col("pairs") > 0).select(
        "profile_id", "item_id",
        F.round("total", 2).cast(schemas.SCORE).alias("score"))
