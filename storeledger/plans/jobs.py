"""Storage jobs: load Silver partitions and publish Gold partitions.

These are the scheduled steps of a refresh, writing to shared storage:

* :func:`load_seller_silver` -- the latest seller report of each branch and
  load day becomes Silver rows in the partition of its load day; a rerun
  replaces the day, a day whose report has no sales is cleared, and the
  classified lines are kept as a side table for audits;
* :func:`publish_seller_gold` -- Silver batches replace whole business days
  of the Gold seller table, writing to the months of those days only, and
  report what each branch lost and gained.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from storeledger.operators import deliveries as D
from storeledger.operators import merge as M
from storeledger.operators import reports as R
from storeledger.plans.reports import BACKFILL_FROM, BACKFILL_TO
from storeledger.sources import lake
from storeledger.sources.tables import SALE_FIELDS, SELLER_COLUMNS, read_table
from storeledger.streaming import detail_refresh
from storeledger.streaming import seller_refresh as S
from storeledger.streaming.versioned import read_days, replace_newer_days

BRANCH_DAY = ["filial", "load_date"]
# By load day only: the number of files follows the calendar, not the number of branches.
SILVER_PARTITIONS = ["load_date"]
LOG_SCHEMA = "run string, logged_at timestamp, counts string, step string"


@dataclass(frozen=True)
class SellerLake:
    """Folders of the seller dataset: Silver rows, classified lines, Gold rows, its day index, the load log."""

    silver: str
    lines: str
    gold: str
    days: str
    log: str


def replace_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the given (filial, load_date) days of a Silver table by ``rows``.

    The partitions of these load days are rewritten, with the rows that other
    branches have there.  Each gets a blank row, which the readers skip: so days
    are cleared in the same write as the others are loaded.  If that write
    fails, the other branches' rows stay in the work folder to restore them from.
    """
    spark = rows.sparkSession
    with lake.ScratchTables(spark, "other-branches", keep_failed=True) as scratch:
        stored = lake.on_load_days(lake.read_or_empty(spark, path, rows.schema), days).where("doc_id IS NOT NULL")
        others = scratch.materialize(stored.join(days, BRANCH_DAY, "left_anti"))
        blank = days.select("load_date").distinct()
        replaced = rows.unionByName(others).unionByName(blank, allowMissingColumns=True)
        lake.write_partitions(replaced, path, SILVER_PARTITIONS)


def load_seller_silver(spark: SparkSession, pages: DataFrame, lake_paths: SellerLake,
                       layout: R.ReportLayout = R.AURORA_LAYOUT, clear: DataFrame | None = None) -> DataFrame:
    """Load Silver seller rows for the branch days present in ``pages``; return the load counts.

    ``pages`` are the report pages of the days to (re)load, every delivery
    of those days included: the latest delivery of each (filial, load_date)
    is read.  Days in ``clear`` that have no delivery are emptied.  Returns one
    row per (filial, load_date) with the document read and the number of Silver
    rows written (0 for a report without sales).
    """
    with lake.ScratchTables(spark, "seller-silver") as scratch:
        latest = scratch.materialize(D.latest_arrival_per_day(pages).select("filial", "load_date", "doc_id"))
        days = latest.select(*BRANCH_DAY)
        if clear is not None:
            days = scratch.materialize(days.union(clear.select(*BRANCH_DAY)).distinct())
        chosen = pages.join(latest.select("doc_id"), "doc_id", "left_semi")
        # Classified once, then both outputs are read from the written table.
        classified = scratch.materialize(R.classify_lines(R.explode_lines(chosen), layout).join(latest, "doc_id"))
        replace_days(classified.drop("seller_page", "seller_line", "section_no", "sale_parts", "supervisor"), days, lake_paths.lines)
        sales = R.with_sale_fields(classified.where("kept"), only=F.lit(True)).select(
            F.col("seller").alias("vendedor"), *SALE_FIELDS, "filial", "load_date", "doc_id", "page_no", "line_no"
        )
        replace_days(sales, days, lake_paths.silver)
        return _log(spark, rows_per_delivery(latest, sales), lake_paths.log, "silver")


def rows_per_delivery(latest: DataFrame, rows: DataFrame) -> DataFrame:
    """How many rows each chosen delivery gave, deliveries without any included."""
    counts = rows.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    return latest.join(counts, "doc_id", "left").select(
        "filial", "load_date", "doc_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def backfill_seller_silver(spark: SparkSession, pages: DataFrame, from_day: str, to_day: str, lake_paths: SellerLake,
                           layout: R.ReportLayout = R.AURORA_LAYOUT) -> DataFrame:
    """Rebuild Silver for the load days from ``from_day`` to ``to_day`` (inclusive); return the load counts.

    Days of the range that are stored but no longer have a report are
    emptied, those without sales included, as they may have classified lines;
    days outside the range are left as they are.
    """
    in_range = F.col("load_date").between(F.to_date(F.lit(from_day)), F.to_date(F.lit(to_day)))
    partitions = StructType([StructField("filial", StringType()), StructField("load_date", DateType())])
    silver, lines = (lake.read_or_empty(spark, path, partitions) for path in (lake_paths.silver, lake_paths.lines))
    stored = silver.union(lines).where(in_range).distinct()
    return load_seller_silver(spark, pages.where(in_range), lake_paths, layout, clear=stored)


def store_past_batches(batches: DataFrame, silver_dir: str) -> None:
    """Write past extraction runs as stored Silver: per branch and load day, the rows of its last batch.

    ``doc_id`` then names the batch that the rows came from.
    """
    by_load_day = batches.withColumn("sale_day", F.col("load_date"))
    last = M.latest_batch_rows(by_load_day).select(*SELLER_COLUMNS, F.col("batch_id").alias("doc_id"), "load_date")
    lake.write_partitions(last, silver_dir, SILVER_PARTITIONS)


def rewrite_silver_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Silver sales after the load days from BACKFILL_FROM to BACKFILL_TO were rebuilt from the reports.

    Past batches are stored first.  The rebuild then replaces whatever is stored
    for the days of the range, empties those without a report or without sales,
    and leaves all other days alone.
    """
    root = lake.work_path(spark, "rewrite-silver-days")
    paths = SellerLake(**{name: f"{root}/{name}" for name in ("silver", "lines", "gold", "days", "log")})
    store_past_batches(read_table(spark, tables_dir, "seller_batches"), paths.silver)
    backfill_seller_silver(spark, read_table(spark, tables_dir, "report_pages"), BACKFILL_FROM, BACKFILL_TO, paths)
    return read_seller_silver(spark, paths.silver).select(*SELLER_COLUMNS, "load_date")


def read_seller_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Silver seller rows, without the blank rows of cleared days."""
    schema = StructType(
        [StructField(c, StringType()) for c in SELLER_COLUMNS if c != "filial"]
        + [StructField("doc_id", StringType()), StructField("page_no", IntegerType()),
           StructField("line_no", IntegerType()), StructField("filial", StringType()),
           StructField("load_date", DateType())]
    )
    return lake.read_or_empty(spark, silver_dir, schema).where("doc_id IS NOT NULL")


def publish_seller_gold(spark: SparkSession, history: DataFrame, batches: DataFrame,
                        lake_paths: SellerLake) -> DataFrame:
    """Merge Silver seller batches into Gold by replacing whole business days; return merge counts.

    ``batches`` carry ``batch_id`` and ``loaded_at`` (their apply order) and
    the seller columns.  Gold is created from ``history`` on the first run
    (only a missing Gold counts as first run).  Only days the batches hold are
    written; an empty batch writes nothing.
    Returns, per branch: rows removed, days replaced, final Gold size.
    """
    if "data_venda" not in batches.columns:
        raise ValueError("seller batches lack the business-date column data_venda")
    S.seed(spark, history, S.RefreshPaths(gold=lake_paths.gold, totals=lake_paths.days, checkpoint=""))
    with lake.ScratchTables(spark, "seller-gold") as scratch:
        before = scratch.materialize(read_days(spark, lake_paths.days, S.TOTALS_SCHEMA))
        counts = _publish(spark, before, batches, lake_paths)
        return _log(spark, counts, lake_paths.log, "gold")


def _publish(spark: SparkSession, before: DataFrame, batches: DataFrame, lake_paths: SellerLake) -> DataFrame:
    fresh = M.latest_batch_rows(M.with_batch_time(M.with_sale_day(batches)), ts_col="batch_time").select(
        *[c for c in SELLER_COLUMNS if c != "filial"],
        F.col("batch_time").alias("src_ts"), F.col("batch_id").alias("src_id"), "filial", "sale_day",
    )
    replace_newer_days(spark, fresh, lake_paths.gold, lake_paths.days, S.GOLD_STORE_SCHEMA, S.daily_totals,
                       S.TOTALS_SCHEMA)
    after = read_days(spark, lake_paths.days, S.TOTALS_SCHEMA)
    return merge_report(before, after, fresh.select("filial").distinct(), "sales")


def merge_report(before: DataFrame, after: DataFrame, touched: DataFrame, rows: str) -> DataFrame:
    """What a merge did to each touched branch, from the day index before and after it.

    ``rows`` names the index column with the rows of a day.  Returns rows
    removed, days replaced, days added and the final size.
    """
    b, a = before.alias("b"), after.alias("a")
    same_day = (F.col("b.filial") == F.col("a.filial")) & F.col("b.sale_day").eqNullSafe(F.col("a.sale_day"))
    known = F.col("b.filial").isNotNull()
    replaced = known & ~F.col("b.src_id").eqNullSafe(F.col("a.src_id"))
    per_branch = a.join(b, same_day, "left").groupBy(F.col("a.filial").alias("filial")).agg(
        F.sum(F.when(replaced, F.col(f"b.{rows}"))).alias("removed"),
        F.count(F.when(replaced, 1)).alias("days_replaced"),
        F.count(F.when(~known, 1)).alias("days_added"),
        F.sum(f"a.{rows}").alias("total"),
    )
    counts = ["removed", "days_replaced", "days_added", "total"]
    return touched.join(per_branch, "filial", "left").select(
        "filial", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def _log(spark: SparkSession, counts: DataFrame, log_dir: str, step: str) -> DataFrame:
    """Append a step's counts to the load log and return them as read back from it."""
    import uuid

    run = uuid.uuid4().hex
    tagged = counts.select(F.lit(step).alias("step"), F.lit(run).alias("run"), F.current_timestamp().alias("logged_at"),
                           F.to_json(F.struct(*counts.columns)).alias("counts"))
    tagged.write.mode("append").partitionBy("step").parquet(log_dir)
    logged = spark.read.schema(LOG_SCHEMA).parquet(log_dir).where((F.col("step") == step) & (F.col("run") == run))
    return logged.select(F.from_json("counts", counts.schema).alias("c")).select("c.*")


def land_captured_reports(spark: SparkSession, captures: DataFrame, bronze_dir: str,
                          workbooks: bool = False) -> DataFrame:
    """Append the report of each fetch session to Bronze; return the sessions that produced none.

    The first PDF (or, with ``workbooks``, the first workbook) of each session
    is appended under its dated object key, partitioned by load day.  Earlier
    arrivals are kept, and sessions already in Bronze are not landed again,
    so a rerun over the same captures adds nothing.
    """
    from storeledger.operators import payloads as P

    landed = P.land_detail_workbooks(captures) if workbooks else P.land_seller_reports(captures)
    with lake.ScratchTables(spark, "captured-reports") as scratch:
        present = lake.read_or_empty(spark, bronze_dir, landed.schema).select("capture_id")
        staged = scratch.materialize(landed.join(present, "capture_id", "left_anti"))
        staged.write.mode("append").partitionBy("load_date").parquet(bronze_dir)
    bronze = spark.read.schema(landed.schema).parquet(bronze_dir)
    return P.sessions_without(captures, bronze)


def read_seller_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    return S.read_gold(spark, gold_dir)


__all__ = [
    "DetailLake",
    "SellerLake",
    "backfill_seller_silver",
    "load_detail_silver",
    "publish_detail_gold",
    "load_seller_silver",
    "publish_seller_gold",
    "read_detail_silver",
    "read_seller_gold",
    "read_seller_silver",
]


@dataclass(frozen=True)
class DetailLake:
    """Folders of the detail dataset: Silver rows, Gold rows and the Gold day index."""

    silver: str
    gold: str
    days: str


def load_detail_silver(spark: SparkSession, sheets: DataFrame, lake_paths: DetailLake) -> DataFrame:
    """Load Silver detail rows of the latest workbook of each branch and load day present in ``sheets``.

    Rows keep the workbook's values by normalised column name (a map), so
    workbooks with different columns share one table.  A rerun replaces the
    day's partition; a day whose latest workbook is rejected or has no rows is
    emptied.  Returns the rows written per (filial, load_date).
    """
    with lake.ScratchTables(spark, "detail-silver") as scratch:
        latest = scratch.materialize(D.latest_arrival_per_day(sheets).select("filial", "load_date", "doc_id"))
        chosen = sheets.join(latest, "doc_id", "left_semi")
        staged = scratch.materialize(detail_refresh.detail_rows_by_name(chosen, need_date=False))
        replace_days(staged, latest, lake_paths.silver)
        return _log(spark, rows_per_delivery(latest, staged), lake_paths.silver + "_log", "detail_silver")


def read_detail_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Silver detail rows, without the blank rows of cleared days."""
    return lake.read_or_empty(spark, silver_dir, detail_refresh.SILVER_SCHEMA).where("doc_id IS NOT NULL")


def publish_detail_gold(spark: SparkSession, sheets: DataFrame, lake_paths: DetailLake) -> DataFrame:
    """Replace, in Gold detail, the business days carried by the workbooks in ``sheets``; return merge counts.

    The newest delivery of each (filial, sale_day) wins, whatever the order
    in which workbooks are published; publishing the same workbooks again
    changes nothing.  Returns, per branch: rows removed, days replaced, days
    added and final Gold size.
    """
    paths = detail_refresh.DetailPaths(gold=lake_paths.gold, days=lake_paths.days, checkpoint="")
    with lake.ScratchTables(spark, "detail-gold") as scratch:
        before = scratch.materialize(read_days(spark, lake_paths.days, detail_refresh.DAYS_SCHEMA))
        detail_refresh.apply_workbooks(spark, sheets, paths)
        after = read_days(spark, lake_paths.days, detail_refresh.DAYS_SCHEMA)
        counts = merge_report(before, after, D.documents(sheets).select("filial").distinct(), "rows")
        return _log(spark, counts, lake_paths.gold + "_log", "detail_gold")
