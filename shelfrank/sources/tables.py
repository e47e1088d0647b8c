"""Reading the stored tables of a data folder.

Every table is one Parquet dataset named after the table.  Readers return
lazy DataFrames: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("list_entries", "export_lines", "books", "profile_lines", "vector_lines", "matrix_lines")


def table_path(data_dir: str, name: str) -> str:
    return "{}/{}.parquet".format(data_dir.rstrip("/"), name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
