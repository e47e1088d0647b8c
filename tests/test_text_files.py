"""Readers of raw text files: write the layouts, read them back."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException
from shelfrank.operators.cooccurrence import cooccurrence
from shelfrank.operators.entries import list_vectors
from shelfrank.sources.text_files import (
    read_interactions, read_seeds, union_batches)

from helpers import entries_df, rows


def write_text(path, lines):
    path.write_text("".join(line + "\n" for line in lines))
    return str(path)


def test_interactions_across_files(spark, tmp_path):
    a = write_text(tmp_path / "a.tsv", ["userid\tx", "1\t10\tx\t4\t1\t100", "1\t20\tx\t3\t0.5\t100"])
    b = write_text(tmp_path / "b.tsv", ["u1\theader", "2\t30\tx\t2\t0\t100", "3\t10\tx\t1\t0\t200"])
    df = read_interactions(spark, [a, b])
    assert df.count() == 4
    entries = df.select("list_id", "item_id", (F.col("pref_a") + F.col("pref_b")).cast("decimal(13,4)").alias("pref"))
    # one list spread over two files is one list
    assert cooccurrence(entries).where("item_a = '30' and item_b = '10'").collect()[0].weight == Decimal("5")


def test_interactions_malformed(spark, tmp_path):
    path = write_text(tmp_path / "c.tsv", ["1\t10\tx\t4\t1\t100", "User\t1\t2\t3\t4\t5"])
    assert read_interactions(spark, path, on_error="drop").count() == 1
    with pytest.raises((CapturedException, PySparkException)):
        read_interactions(spark, path).collect()


def test_seeds_file(spark, tmp_path):
    path = write_text(tmp_path / "seeds.csv", ["10:5", "20:2", "10:2", "30:5:extra", "bad"])
    got = {(r.profile_id, r.item_id, r.seed_weight) for r in read_seeds(spark, path).collect()}
    assert got == {("0", "10", Decimal("5")), ("0", "20", Decimal("2")), ("0", "30", Decimal("5"))}


def test_union_batches(spark):
    a = entries_df(spark, [(1, "a", "1")])
    b = entries_df(spark, [(1, "b", "2"), (1, "a", "1")])
    assert union_batches([a, b]).count() == 3
