"""Laws of the matrix and the scores, on generated and on real entries."""

from __future__ import annotations

import os
from decimal import Decimal

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F
from shelfrank.operators.cooccurrence import cooccurrence, item_pairs
from shelfrank.operators.scoring import score_literal_profiles, score_profiles, seeds_from_items
from shelfrank.operators.skew import salted_join
from shelfrank.plans import common

from helpers import entries_df, rows

ENTRY = st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", "c", "057", "57"]),
                  st.decimals(min_value=-5, max_value=10, places=2))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ENTRY, min_size=1, max_size=14))
def test_matrix_laws(spark, data):
    entries = entries_df(spark, data)
    per_list = {}
    for l, _, p in data:
        n, s = per_list.get(l, (0, Decimal(0)))
        per_list[l] = (n + 1, s + p)
    pairs = sum(n * (n - 1) for n, _ in per_list.values())
    total = sum((n - 1) * s for n, s in per_list.values())
    matrix = cooccurrence(entries, block_items=2)
    assert item_pairs(entries, block_items=2).count() == pairs
    got = matrix.agg(F.sum("weight")).collect()[0][0]
    assert (got or Decimal(0)) == total
    assert rows(matrix) == rows(cooccurrence(entries))
    seed_rows = [("p", "a", 5), ("p", "057", 2), ("q", "b", 1)]
    seeds = spark.createDataFrame([(p, i, Decimal(w)) for p, i, w in seed_rows], "profile_id string, item_id string, seed_weight decimal(12,4)")
    assert rows(score_literal_profiles(entries, seed_rows)) == rows(score_profiles(matrix, seeds))


def test_scores_are_linear_in_weights(spark, small_dir):
    entries = common.entries(spark, small_dir)
    matrix = cooccurrence(entries, source_items=common.DEFAULT_SEED_ITEMS)
    once = score_profiles(matrix, seeds_from_items(spark, common.DEFAULT_SEED_ITEMS, 1))
    five = score_profiles(matrix, seeds_from_items(spark, common.DEFAULT_SEED_ITEMS, 5))
    joined = once.join(five.withColumnRenamed("score", "s5"), ["profile_id", "item_id"], "full_outer")
    assert joined.where(F.abs(F.col("score") * 5 - F.col("s5")) > Decimal("0.03")).count() == 0


def test_pruned_rows_equal_full_matrix(spark, small_dir):
    entries = common.entries(spark, small_dir)
    full = cooccurrence(entries).where(F.col("item_a").isin(list(common.DEFAULT_SEED_ITEMS)))
    assert rows(cooccurrence(entries, source_items=common.DEFAULT_SEED_ITEMS)) == rows(full)


def test_salted_join_equals_plain_join(spark):
    left = spark.createDataFrame([("h", i) for i in range(30)] + [("c", 0)], "k string, x int")
    right = spark.createDataFrame([("h", "p{}".format(i)) for i in range(20)] + [("c", "q")], "k string, p string")
    assert rows(salted_join(left, right, "k", "p", target_rows=7)) == rows(left.join(right, "k"))
