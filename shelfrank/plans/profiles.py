"""Jobs that score many profiles: chosen books from profile files, from users'
own entries, or from lists themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import coverage
from shelfrank.operators.cooccurrence import cooccurrence
from shelfrank.operators.entries import with_preference
from shelfrank.operators.hot_rows import recommend_top, top_k_scores
from shelfrank.operators.factors import list_item_factors as learn, top_k_by_factors
from shelfrank.operators.lists import holdout_hit_rate as hit_rate, list_seeds, suggest_for_lists
from shelfrank.operators.scoring import (
    attach_names, partial_scores as partials_of, score_profiles)
from shelfrank.plans import common
from shelfrank.plans.model import recent_entries
from shelfrank.sources.profiles import parse_profile_lines as parse_profiles, seeds_from_user_entries as user_seeds
from shelfrank.sources.tables import read_table
from shelfrank.functions.encode import score_line
from shelfrank.config import materialize, new_run_dir


def profile_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen books of every profile file."""
    return parse_profiles(read_table(spark, data_dir, "profile_lines"))


def seed_rows(spark: SparkSession, data_dir: str, seeds: DataFrame) -> DataFrame:
    """Matrix rows of the books some profile chose, with full weights.

    The chosen books are semi-joined into the first side of the pair join, so
    rows nobody asks for are never built.
    """
    return cooccurrence(common.entries(spark, data_dir), source_items=seeds.select("item_id"))


def parse_profile_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weight per profile and chosen book, the largest of its lines."""
    return profile_seeds(spark, data_dir)


def partial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """weight(a) * W[a, b] per profile, chosen book a and cell."""
    seeds = profile_seeds(spark, data_dir)
    return partials_of(seed_rows(spark, data_dir, seeds), seeds)


def total_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored book of every profile, rounded once."""
    seeds = profile_seeds(spark, data_dir)
    return score_profiles(seed_rows(spark, data_dir, seeds), seeds)


def top_k_per_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best 20 books of every profile, ranked, without names."""
    seeds = profile_seeds(spark, data_dir)
    return top_k_scores(materialize(seed_rows(spark, data_dir, seeds)), seeds, common.SERVING_K)


def recommend_for_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named top 5 of every profile against the entry matrix."""
    seeds = profile_seeds(spark, data_dir)
    return recommend_top(materialize(seed_rows(spark, data_dir, seeds)), seeds, common.names(spark, data_dir), common.TOP_K)


def recommend_with_recent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named top 5 of every profile against the recent half-year matrix."""
    seeds = profile_seeds(spark, data_dir)
    matrix = cooccurrence(recent_entries(spark, data_dir), source_items=seeds.select("item_id"))
    return recommend_top(materialize(matrix), seeds, common.names(spark, data_dir), common.TOP_K)


def profile_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: lines, usable chosen books, scored books, best score."""
    lines = read_table(spark, data_dir, "profile_lines")
    seeds = parse_profiles(lines)
    return coverage.profile_coverage(lines, seeds, materialize(seed_rows(spark, data_dir, seeds)))


def unmatched_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen books without any cell, per profile, and whether they are catalogued."""
    seeds = profile_seeds(spark, data_dir)
    return coverage.unmatched_seeds(seeds, seed_rows(spark, data_dir, seeds), read_table(spark, data_dir, "books"))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each chosen book contributed to each top-5 recommendation."""
    seeds = profile_seeds(spark, data_dir)
    matrix = materialize(seed_rows(spark, data_dir, seeds))
    return coverage.explain(top_k_scores(matrix, seeds, common.TOP_K), matrix, seeds)


def profile_score_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every profile's scores as text lines, one folder per profile.

    The lines are written partitioned by profile, so rewriting a profile
    replaces its folder only (dynamic partition overwrite).  Returns the lines.
    """
    scores = materialize(total_scores(spark, data_dir))
    lines = scores.select("profile_id", "item_id",
                          score_line(F.col("profile_id"), F.col("item_id"), F.col("score")).alias("line"))
    path = new_run_dir(spark, "profile_score_export")
    export_profile_lines(lines, path)
    return lines


def export_profile_lines(lines: DataFrame, path: str) -> None:
    """Write ``line`` text under ``path/profile_id=<id>/``, replacing only the
    folders of the profiles present in ``lines``.

    The lines of a profile, at most one per book, go to one task and into one
    file; otherwise every task would open a file for every profile."""
    (lines.select("line", "profile_id").repartition("profile_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("profile_id").text(path))


def seeds_from_user_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile per user from the books of the user's own entries, weight 5."""
    return user_seeds(common.entries(spark, data_dir, "user_id"), common.DEFAULT_SEED_WEIGHT)


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named top 5 of every user, taking the user's own books as chosen books."""
    entries = common.entries(spark, data_dir, "user_id")
    seeds = user_seeds(entries, common.DEFAULT_SEED_WEIGHT)
    matrix = materialize(cooccurrence(entries.select("list_id", "item_id", "pref"), source_items=seeds.select("item_id")))
    return recommend_top(matrix, seeds, common.names(spark, data_dir), common.TOP_K)


def complete_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five books to add to every list, scored from the list's own books."""
    entries = common.entries(spark, data_dir)
    seeds = list_seeds(entries, common.DEFAULT_SEED_WEIGHT)
    top = suggest_for_lists(materialize(cooccurrence(entries)), seeds, common.TOP_K)
    named = attach_names(top, common.names(spark, data_dir))
    return named.select(F.col("profile_id").alias("list_id"), "rank", "item_id", "score", "name")


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each list's hidden latest book comes back in its top 5."""
    store = common.store(spark, data_dir)
    return hit_rate(with_preference(store, "added_at"), common.TOP_K, common.DEFAULT_SEED_WEIGHT)




def factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 books per profile by factor similarity to its chosen books.

    Candidates are the books the chosen books co-occur with; they are ranked
    by the dot product of learned vectors instead of by co-occurrence weight.
    """
    entries = common.entries(spark, data_dir)
    seeds = profile_seeds(spark, data_dir)
    factors = materialize(learn(entries))
    top = top_k_by_factors(materialize(seed_rows(spark, data_dir, seeds)), seeds, factors, common.TOP_K)
    return attach_names(top, common.names(spark, data_dir)).select("profile_id", "rank", "item_id", "score", "name")
