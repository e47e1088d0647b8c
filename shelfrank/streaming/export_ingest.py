"""Parse export lines as uploads arrive.

Each batch classifies its lines once and writes three batch partitions:
well-formed rows (with their upload time), malformed lines with a reason
(the quarantine), and the uploads it saw.  The current parsed store is the
well-formed rows of the latest upload of each file over all batches, so a
newer upload retracts the rows of an older one whatever order they arrive in,
and an older upload arriving late changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank import schemas
from shelfrank.config import new_run_dir
from shelfrank.sources import exports
from shelfrank.streaming.common import read_parts, run_available, table_stream, write_part

PARSED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("pref_a", schemas.RATING),
    T.StructField("pref_b", schemas.RATING),
    T.StructField("list_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
])
QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])
UPLOADS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])


def ingest_batch(out: str):
    """The ``foreachBatch`` handler writing under ``out``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = exports.classify(batch).persist()
        try:
            write_part(classified.where(F.col("status") == "ok").select(*PARSED.fieldNames()),
                       out + "/parsed", batch_id)
            write_part(classified.where(F.col("status") == "malformed").select(*QUARANTINE.fieldNames()),
                       out + "/quarantine", batch_id)
            write_part(classified.select("file_name", "uploaded_at").distinct(), out + "/uploads", batch_id)
        finally:
            classified.unpersist()
    return handle


def current_store(spark: SparkSession, out: str) -> DataFrame:
    """Parsed rows of the latest upload of every file seen so far."""
    latest = read_parts(spark, out + "/uploads", UPLOADS).groupBy("file_name").agg(
        F.max("uploaded_at").alias("uploaded_at"))
    parsed = read_parts(spark, out + "/parsed", PARSED)
    return parsed.join(latest, ["file_name", "uploaded_at"], "left_semi").select(*exports.PARSED)


def current_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines of the latest uploads."""
    latest = read_parts(spark, out + "/uploads", UPLOADS).groupBy("file_name").agg(
        F.max("uploaded_at").alias("uploaded_at"))
    bad = read_parts(spark, out + "/quarantine", QUARANTINE)
    return bad.join(latest, ["file_name", "uploaded_at"], "left_semi").select("file_name", "line_no", "line", "reason")


def ingest_stream(stream: DataFrame, out: str) -> DataFrame:
    """Run the ingest over everything ``stream`` holds now; return the store."""
    run_available(stream, ingest_batch(out), out + "/_progress")
    return current_store(stream.sparkSession, out)


def streaming_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export lines table as a stream and return the parsed store."""
    out = new_run_dir(spark, "stream_ingest")
    return ingest_stream(table_stream(spark, data_dir, "export_lines"), out)
