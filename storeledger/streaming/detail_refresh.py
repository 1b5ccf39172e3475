"""Streaming detail refresh: workbook deliveries in, Gold detail rows out.

Each delivered workbook (decoded sheet rows) replaces,
for its branch, the business days its rows carry; across deliveries the
latest arrival (ties by ``doc_id``) wins each day, whatever the order in which
files are picked up.  Gold detail rows keep the workbook's values as a map
from normalised column name to cell, so workbooks with different columns
share one table without rewriting it when a new column appears; the wide
view is a projection at read time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from storeledger.operators import merge as M
from storeledger.operators import workbooks as W
from storeledger.sources.lake import ScratchTables
from storeledger.sources.tables import CELL, SCHEMAS
from storeledger.streaming.landing import whole_deliveries
from storeledger.streaming.versioned import DAY_FIELDS, index_schema, read_days, replace_newer_days, store_schema

ROW_FIELDS = [
    StructField("doc_id", StringType()),
    StructField("row_no", IntegerType()),
    StructField("load_date", DateType()),
    StructField("cells", MapType(StringType(), CELL)),
]
DETAIL_STORE_SCHEMA = store_schema(ROW_FIELDS)


# Columns of the rows that detail_rows_by_name gives.
SILVER_SCHEMA = StructType([StructField("arrival_ts", TimestampNTZType())] + ROW_FIELDS + DAY_FIELDS)
DAYS_SCHEMA = index_schema(StructType([StructField("rows", LongType())]))


@dataclass(frozen=True)
class DetailPaths:
    """Gold detail rows, their day index, and the stream checkpoint."""

    gold: str
    days: str
    checkpoint: str


def day_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("filial", "sale_day").agg(F.count(F.lit(1)).alias("rows"))


def detail_rows_by_name(sheets: DataFrame, need_date: bool = True) -> DataFrame:
    """Data rows of accepted workbooks with their cells keyed by column name.

    ``need_date`` leaves out workbooks without a business-date column, which
    cannot be merged into Gold.
    """
    books = W.accepted_books(W.workbooks(sheets), need_date=need_date)
    rows = W.book_rows(sheets, books)
    entries = F.filter(
        F.arrays_zip(F.col("names").alias("k"), F.col("cells").alias("v")),
        lambda e: e["k"].isNotNull() & (e["k"] != W.BRANCH_COLUMN),
    )
    return rows.select(
        "doc_id", "row_no", "load_date", "arrival_ts", F.map_from_entries(entries).alias("cells"), "filial",
        W.day_of_cell(W.cell_named(W.DATE_COLUMN)).alias("sale_day"),
    )


def apply_workbooks(spark: SparkSession, sheets: DataFrame, paths: DetailPaths) -> None:
    """Replace, in Gold detail, the business days carried by a set of workbook deliveries."""
    with ScratchTables(spark, "workbooks") as scratch:
        # Read twice: to find the newest delivery of each day, and for its rows.
        rows = scratch.materialize(detail_rows_by_name(sheets))
        fresh = M.latest_batch_rows(rows, ts_col="arrival_ts", id_col="doc_id").select(
            "doc_id", "row_no", "load_date", "cells", F.col("arrival_ts").alias("src_ts"),
            F.col("doc_id").alias("src_id"), "filial", "sale_day",
        )
        replace_newer_days(spark, fresh, paths.gold, paths.days, DETAIL_STORE_SCHEMA, day_rows, DAYS_SCHEMA)


def start_detail_refresh(spark: SparkSession, landing_dir: str, paths: DetailPaths,
                         files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["sheet_rows"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing_dir)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_workbooks(batch.sparkSession, whole_deliveries(batch, landing_dir), paths)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Gold detail rows: branch, business day, source delivery, row and its cells by name."""
    return read_days(spark, gold_dir, DETAIL_STORE_SCHEMA).select(
        "filial", "sale_day", "doc_id", "row_no", "load_date", "cells"
    )
