"""Scores of very large weights are exact and leave other profiles alone."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shelfrank import schemas
from shelfrank.operators.scoring import score_literal_profiles, score_profiles


@pytest.fixture
def large(spark):
    cells = [("a", "x", Decimal("20000000000.1234")), ("b", "x", Decimal("2.5")), ("a", "y", Decimal("99999999999999999999.9999"))]
    seeds = [("large", "a", Decimal("99999999.9999")), ("large", "b", Decimal(1)), ("small", "b", Decimal(5))]
    return spark.createDataFrame(cells, schemas.MATRIX), spark.createDataFrame(seeds, schemas.SEEDS)


EXPECTED = {
    ("large", "x"): Decimal("2000000000010340002.50"),
    ("large", "y"): Decimal("9999999999989999999999990000.00"),
    ("small", "x"): Decimal("12.50"),
}


def test_products_beyond_64_bits_are_exact(large):
    assert {(r.profile_id, r.item_id): r.score for r in score_profiles(*large).collect()} == EXPECTED


def test_fixed_profile_with_the_largest_weight(spark):
    most = Decimal("99999999.9999")
    entries = spark.createDataFrame([(1, "a", most), (1, "b", most)], schemas.ENTRY)
    scores = score_literal_profiles(entries, [("0", "a", most)]).collect()
    assert [(r.item_id, r.score) for r in scores] == [("b", round(most * most, 2))]
