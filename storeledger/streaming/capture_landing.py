"""Streaming Bronze landing of seller reports from intercepted responses.

Fetch-session responses stream in; PDF responses are appended, exactly once
per micro-batch, to a Bronze candidates table by the built-in Parquet file
sink (its commit log makes a retried micro-batch invisible).  A session may
spread over several micro-batches, so the landed report of a session -- its
PDF with the smallest ``seq`` -- is resolved when the table is read; the
stream itself keeps no state and drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeledger.operators import payloads as P
from storeledger.sources.tables import SCHEMAS


def start_capture_landing(spark: SparkSession, captures_dir: str, bronze_dir: str, checkpoint_dir: str,
                          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append every PDF response arriving in ``captures_dir`` to the Bronze candidates table."""
    reader = spark.readStream.schema(SCHEMAS["captures"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    responses = reader.parquet(captures_dir)
    pdfs = responses.where(P.is_pdf(F.col("content_type"), F.col("content"))).withColumn(
        "capture_day", F.to_date("captured_at")
    )
    writer = (
        pdfs.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("capture_day")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(bronze_dir)


def landed_reports(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The landed seller report of each session: its first PDF, under its dated key."""
    schema = SCHEMAS["captures"]
    candidates = spark.read.schema(schema).parquet(bronze_dir)
    return P.land_seller_reports(candidates)
