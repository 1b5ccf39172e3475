"""A store of whole business days, newest delivery wins.

Two tables are kept side by side:

* the **store** holds the rows of each (filial, sale_day), tagged with the
  version of the delivery they came from (``src_ts`` arrival time, ``src_id``
  document id; null for an initial history);
* the **day index** holds one small row per stored day and version, with per-day
  figures.

Both only grow: each write adds its days in partitions of its own, by month of
the business day, and nothing stored is read or rewritten.  Readers take, per
(filial, sale_day), the rows of the newest delivery, and of several writes of
one delivery the last (:func:`newest_days`).  So a micro-batch costs what it
brings, the number of files follows the calendar and not the number of
branches, and applying rows again -- or in any order -- gives the same result.

The initial history is the oldest version of every day.  A mark beside the
store, written last, tells that all of it arrived; until then each start
applies it again, which leaves days of newer deliveries alone.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from storeledger.sources import lake

STORE_PARTITIONS = ["sale_month", "written"]
INDEX_PARTITIONS = ["written"]
VERSION_FIELDS = [
    StructField("src_ts", TimestampNTZType()),
    StructField("src_id", StringType()),
    # When the rows were written: nanoseconds, one value per write.
    StructField("written", LongType()),
]
VERSION = [f.name for f in VERSION_FIELDS]
DAY_FIELDS = [StructField("filial", StringType()), StructField("sale_day", StringType())]


def store_schema(fields: list[StructField]) -> StructType:
    """Schema of a store whose rows have the given fields."""
    return StructType(fields + DAY_FIELDS + VERSION_FIELDS + [StructField("sale_month", StringType())])


def index_schema(figures: StructType) -> StructType:
    """Schema of a day index with the given per-day figures."""
    return StructType(DAY_FIELDS + list(figures.fields) + VERSION_FIELDS)


def month_of(day: Column) -> Column:
    """The month ``yyyy-MM`` of a business day, ``undated`` if it is no ISO date."""
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.substring(day, 1, 7)).otherwise("undated")


def _same_day(a: str, b: str):
    return (F.col(f"{a}.filial") == F.col(f"{b}.filial")) & F.col(f"{a}.sale_day").eqNullSafe(F.col(f"{b}.sale_day"))


def newest_days(stored: DataFrame) -> DataFrame:
    """Of all versions of each (filial, sale_day) in a store or an index, the rows of the newest one."""
    versions = stored.select("filial", "sale_day", *VERSION).distinct()
    newest = versions.groupBy("filial", "sale_day").agg(F.max(F.struct(*VERSION)).alias("_newest"))
    same_version = _same_day("s", "n") & (F.col("s.written") == F.col("n._newest.written"))
    return stored.alias("s").join(newest.alias("n"), same_version, "left_semi")


def day_index_rows(rows: DataFrame, figures: Callable[[DataFrame], DataFrame], schema: StructType) -> DataFrame:
    """Index rows of whole days: their figures and version."""
    versions = rows.select("filial", "sale_day", *VERSION).distinct()
    joined = figures(rows).alias("p").join(versions.alias("v"), _same_day("p", "v"))
    return joined.select("p.*", *[f"v.{name}" for name in VERSION]).select(*schema.names)


def seed_days(spark: SparkSession, rows: DataFrame, store: str, index: str, schema: StructType,
              figures: Callable[[DataFrame], DataFrame], idx_schema: StructType) -> None:
    """Write initial rows (with null versions) and their day index, unless that was completed before."""
    mark = f"{store.rstrip('/')}_seeded"
    if not lake.read_or_empty(spark, mark, StructType([StructField("id", LongType())])).isEmpty():
        return
    replace_newer_days(spark, rows, store, index, schema, figures, idx_schema)
    spark.range(1).write.mode("overwrite").parquet(mark)


def replace_newer_days(spark: SparkSession, fresh: DataFrame, store: str, index: str, schema: StructType,
                       figures: Callable[[DataFrame], DataFrame], idx_schema: StructType) -> None:
    """Store the days of ``fresh``; those that are not older than the stored ones replace them.

    ``fresh`` holds, per (filial, sale_day), the rows of one delivery with
    its ``src_ts, src_id``.  A store or an index that lost its files fails
    before anything is written.
    """
    for path, stored in ((store, schema), (index, idx_schema)):
        lake.read_or_empty(spark, path, stored)
    written = time.time_ns()
    stamped = fresh.withColumns({"written": F.lit(written), "sale_month": month_of(F.col("sale_day"))})
    lake.write_partitions(stamped.select(*schema.names), store, STORE_PARTITIONS)
    # The figures come from the rows just written, so the deliveries are read once.
    added = lake.read_or_empty(spark, store, schema).where(F.col("written") == written)
    lake.write_partitions(day_index_rows(added, figures, idx_schema), index, INDEX_PARTITIONS)


def read_days(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current days of a store or an index; none if it was never written."""
    return newest_days(lake.read_or_empty(spark, path, schema))
