"""Hard negatives against comparing everything, on vectors made up for the tests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import hard_negatives


def plain(rows, is_anchor):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (i, label, v) in enumerate(rows):
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for k, (j, other, w) in enumerate(rows) if k != at)
        for s, j, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
            out += [(i, j, rank, k, -s, -t) for rank, (t, k, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hilbert_neighbours_touch():
    """Every cell comes once, and consecutive cells differ by one step in one dimension."""
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        places = hard_negatives.hilbert_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


@pytest.fixture(scope="module")
def rows():
    """Close groups whose labels are mixed at the edges, repeats, ties, odd vectors and nulls."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    data = [(i, (centres[i % 12] + rng.normal(size=6) * 0.2).tolist(), i % 4 if i % 9 else (i + 1) % 4) for i in range(600)]
    data += [(1000 + i, data[0][1], i % 2) for i in range(80)] + [data[10], data[20], (20, data[3][1], 1)]
    data += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [float("nan")] * 6, 1), (2030, [float("inf")] * 6, 2), (2040, [1.0] * 6, None), (None, [1.0] * 6, 1), (2050, [], 1), (2060, [0.5], 3)]
    return data


@pytest.mark.parametrize("sizes", [None, (16, 8, 5)])
def test_negatives_equal_comparing_everything(spark, rows, sizes, monkeypatch):
    if sizes:
        for name, size in zip(("BLOCK_ROWS", "CHUNK_ROWS", "PAGE_BLOCKS"), sizes):
            monkeypatch.setattr(hard_negatives, name, size)
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, row string").repartition(3)
    got = hard_negatives.mine(df, F.col("vec_id") % 10 == 0, F.col("label")).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0, F.col("label")).count() == 0


def test_zone_maps_spare_most_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    blocks = hard_negatives.in_blocks(hard_negatives.whole_vectors(df, "vec_id", "embedding", F.col("label")))
    asked = blocks.where("vec_id % 10 = 0").select(F.col("row").alias("query"), F.lit(0).alias("chunk"), F.col("row").alias("own"), "vector", "label",
                                                   F.lit(1 - hard_negatives.ANY_SCORE).alias("low"), F.lit(hard_negatives.ANY_SCORE).alias("high"))
    read = hard_negatives.reads(asked, blocks, True, 5).count()
    assert read < 0.15 * asked.count() * blocks.where("zone IS NOT NULL").count()


def test_large_components_stay_exact():
    big = np.array([[2**28 + 1, 3], [1, 1]])
    assert hard_negatives.products(big, big).tolist() == [[(2**28 + 1) ** 2 + 9, 2**28 + 4], [2**28 + 4, 2]]
    with pytest.raises(OverflowError):
        hard_negatives.products(big * 2**10, big * 2**10)


def test_stored_vectors(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    got = hard_negatives.mine(df, F.col("vec_id") % 20 == 0, F.col("label")).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 20 == 0)
