"""Keep the fixed profile's named top 5 current as entries stream in.

The incremental refresh keeps only the matrix rows of the profile's chosen
books (the cell deltas are restricted to them), and after every batch the
top 5 is recomputed from those rows and published, replacing the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.config import new_run_dir
from shelfrank.operators.scoring import recommend, seeds_from_items
from shelfrank.plans import common
from shelfrank.streaming.common import run_available, table_stream
from shelfrank.streaming.model_refresh import model_from_deltas, refresh_batch


def publish_top(names: DataFrame, seed_rows, k: int = 5):
    items = [i for _, i, _ in seed_rows]

    def publish(spark: SparkSession, out: str) -> None:
        profile, _, weight = seed_rows[0]
        seeds = seeds_from_items(spark, items, weight, profile)
        top = recommend(model_from_deltas(spark, out), seeds, names, k, small_seeds=True)
        top.write.mode("overwrite").parquet(out + "/top")
    return publish


def recommendations_stream(stream: DataFrame, names: DataFrame, out: str, seed_rows, k: int = 5) -> DataFrame:
    """Run the refresh over everything ``stream`` holds now; return the top k."""
    items = [i for _, i, _ in seed_rows]
    run_available(stream, refresh_batch(out, source_items=items, publish=publish_top(names, seed_rows, k)),
                  out + "/_progress")
    return stream.sparkSession.read.parquet(out + "/top")


def streaming_recommendations_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entry store and keep the fixed profile's named top 5 current."""
    out = new_run_dir(spark, "stream_top")
    return recommendations_stream(table_stream(spark, data_dir, "list_entries"), common.names(spark, data_dir), out,
                                  common.default_seed_rows(), common.TOP_K)
