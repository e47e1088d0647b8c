"""Storing intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfrank.config import new_run_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and return a scan of the written files.

    This computes the result once for all its readers and cuts its lineage, so
    a lost executor never sends the job back before this point.  The shuffle
    files of the step are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_fields(schema: StructType, fields: str) -> StructType:
    """``schema`` and then the fields of a DDL text."""
    return StructType([*schema.fields, *StructType.fromDDL(fields).fields])
