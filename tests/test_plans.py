"""Physical plans: filters reach the scan, no Python row evaluation, no
cartesian products."""

from __future__ import annotations

import re

from shelfrank.plans import model, profiles


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matrix_and_profiles_stay_on_the_jvm(spark, small_dir):
    for df in (model.cooccurrence_matrix(spark, small_dir), profiles.recommend_for_profiles(spark, small_dir),
               model.windowed_cooccurrence(spark, small_dir)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "EvalPython" not in text


def test_recent_window_reaches_scan(spark, small_dir):
    text = plan(model.windowed_cooccurrence(spark, small_dir))
    assert "GreaterThanOrEqual(added_at" in text and "LessThan(added_at" in text


def test_matrix_build_sends_each_pair_of_books_once(spark, small_dir):
    """The two cells of a pair travel as one row, so pairs are joined in one direction only."""
    assert re.search(r"item_a#\d+ <= item_b#\d+", plan(model.cooccurrence_matrix(spark, small_dir)))
