"""The book catalogue: id to display name, from files or a SQL database.

An id can appear several times (revised editions); one name is chosen per id,
the smallest non-null name in binary order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def catalogue_names(books: DataFrame) -> DataFrame:
    """One row per distinct id: ``item_id, name, editions``.

    ``min`` skips NULL names, so an id whose names are all NULL gets NULL.
    """
    return books.groupBy("item_id").agg(
        F.min("name").alias("name"), F.count(F.lit(1)).alias("editions"))


def lookup_name(books: DataFrame, item_id: str) -> DataFrame:
    """The display name of one id, matched exactly; no row when it is absent.

    The equality reaches the scan (or the database) as a pushed filter, and
    the aggregate runs over that id's rows only.
    """
    return (books.where(F.col("item_id") == F.lit(item_id))
            .groupBy("item_id").agg(F.min("name").alias("name"))
            .select("name"))


def read_catalogue_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                        num_partitions: int | None = None) -> DataFrame:
    """Read ``table (item_id, name)`` over JDBC.

    Filters such as ``item_id = '23'`` on the result are sent to the database.
    ``num_partitions`` with a numeric ``partitionColumn`` in ``properties``
    spreads the read over several connections.
    """
    opts = dict(properties or {})
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    return spark.read.jdbc(url, table, properties=opts).select("item_id", "name")
