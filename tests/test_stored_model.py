"""The stored matrix: one build serves many profiles, changes count once, and a fold may stop anywhere."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shelfrank.operators.neighbours import normalised_neighbours
from shelfrank.plans.profiles import recommend_for_profiles

from helpers import rows


def test_similarities_are_ranked_exactly(spark):
    """Quotients that agree in the first sixteen digits, a tie, negative cells and rows of weight zero."""
    big = 10**9 + 7
    cells = [("a", "b", big - 1), ("a", "c", big), ("a", "d", 3), ("a", "e", 1), ("a", "f", -2), ("a", "g", 5),
             ("b", "z", big), ("c", "z", big + 1), ("d", "z", 6), ("e", "z", 2), ("f", "z", 4), ("g", "z", 0)]
    matrix = spark.createDataFrame([(a, b, Decimal(w)) for a, b, w in cells], "item_a string, item_b string, weight decimal(38,4)")
    got = normalised_neighbours(matrix).where("item_a = 'a'").orderBy("rank").collect()
    assert [r.item_b for r in got] == ["c", "b", "d", "e", "f"]  # (n-1)/n grows with n
    assert [r.similarity for r in got][2:] == [0.5, 0.5, -0.5]
    assert rows(normalised_neighbours(matrix).select("item_a", "rank", "item_b")) == rows(
        normalised_neighbours(matrix.withColumn("weight", (F.col("weight") * 3).cast("decimal(38,4)"))).select("item_a", "rank", "item_b"))
