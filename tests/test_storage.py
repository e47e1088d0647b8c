"""How much is kept, sent and written for large tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import entries_df, rows
from shelfrank.config import materialize
from shelfrank.operators.cooccurrence import blocked_pairs, list_item_stats
from shelfrank.operators.propagate import propagate
from shelfrank.plans.profiles import export_profile_lines


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shared_shuffles(df) -> int:
    """How often the plan that gave the rows of ``df`` reads a shuffle once more."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("ReusedExchange")


def test_reads_of_a_stored_table_share_their_shuffle(spark, no_broadcast):
    table = materialize(spark.range(100).select(F.col("id").cast("string").alias("a"), (F.col("id") % 7).alias("b")))
    few, more = (table.join(spark.range(n).select(F.col("id").cast("string").alias("a")), "a").select("a", "b") for n in (30, 50))
    assert shared_shuffles(few.unionByName(more)) == 1


def test_steps_share_the_shuffle_of_the_matrix(spark, no_broadcast):
    cells = [("a", "b", 2), ("b", "c", 3), ("c", "a", 5), ("c", "d", 7)]
    matrix = spark.createDataFrame(cells, "item_a string, item_b string, w int").select("item_a", "item_b", F.col("w").cast("decimal(38,4)").alias("weight"))
    start = spark.createDataFrame([("a", 1)], "item_id string, s int").select("item_id", F.col("s").cast("decimal(20,4)").alias("score"))
    result = propagate(matrix, start)
    assert shared_shuffles(result) == 2
    assert {(r.item_id, int(r.score)) for r in result.collect()} == {("a", 30), ("d", 42)}


def test_pairs_of_lists_are_spread_over_all_tasks(spark):
    entries = entries_df(spark, [(i % 20, "b{}".format(i), 1) for i in range(200)])
    assert blocked_pairs(list_item_stats(entries)).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_each_profile_is_exported_to_one_file(spark, tmp_path):
    lines = spark.range(0, 400, 1, 4).select(F.concat(F.lit("p"), F.col("id") % 5).alias("profile_id"), F.col("id").cast("string").alias("line"))
    export_profile_lines(lines, str(tmp_path / "export"))
    assert len(list(Path(tmp_path).glob("export/profile_id=*/part-*"))) == 5
    assert rows(spark.read.text(str(tmp_path / "export")).select("value")) == rows(lines.select("line").withColumnRenamed("line", "value"))
