"""Requested refresh runs: which branches a run refreshes, what input it has, what it loads.

A run names a load day and a comma list of raw branch names (empty means the
default branch).  Instead of looping over branches, the jobs turn the runs
into (run, branch, day) rows and join them with the deliveries, so every
branch of every run is refreshed by the same Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.branches import DEFAULT_BRANCH, DETAIL_DATASET, SELLER_DATASET, branch_slug
from storeledger.functions.text import strip_ws
from storeledger.operators import deliveries as D
from storeledger.operators import merge as M
from storeledger.operators import workbooks as W
from storeledger.plans.gold import history
from storeledger.plans.reports import extract_sales
from storeledger.sources.lake import written_once
from storeledger.sources.tables import read_table

SCOPE_FULL = "full"
SCOPE_DETAIL = "detail"


def resolve_profiles(runs: DataFrame) -> DataFrame:
    """One row per (run_id, filial) a run refreshes, with the position of its first mention."""
    pieces = F.filter(F.transform(F.split(F.col("profiles"), ","), lambda p: strip_ws(p)), lambda p: p != "")
    listed = F.when(F.col("profiles").isNull() | (F.size(pieces) == 0), F.array(F.lit(DEFAULT_BRANCH))).otherwise(
        pieces
    )
    exploded = runs.select("run_id", "run_date", "scope", F.posexplode(listed).alias("_pos", "_name"))
    return exploded.groupBy("run_id", branch_slug(F.col("_name")).alias("filial")).agg(
        (F.min("_pos") + 1).cast("int").alias("pos"), F.first("run_date").alias("run_date"),
        F.first("scope").alias("scope"),
    )


def resolve_run_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested run expanded into the branches it refreshes."""
    return resolve_profiles(read_table(spark, tables_dir, "run_requests"))


def _coverage(spark: SparkSession, tables_dir: str, reports: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Each run and branch against the tables of delivered reports and workbooks."""
    targets = resolve_profiles(read_table(spark, tables_dir, "run_requests"))

    def days(docs: DataFrame, flag: str) -> DataFrame:
        return docs.select("filial", F.col("load_date").alias("run_date")).distinct().withColumn(flag, F.lit(True))

    cov = targets.join(days(reports, "has_seller_report"), ["filial", "run_date"], "left").join(
        days(workbooks, "has_detail_report"), ["filial", "run_date"], "left"
    )
    seller = F.coalesce("has_seller_report", F.lit(False))
    detail = F.coalesce("has_detail_report", F.lit(False))
    missing = F.when(F.col("scope") == SCOPE_DETAIL, ~detail).otherwise(~seller | ~detail)
    return cov.select(
        "run_id", "filial", "run_date", "scope", "pos", seller.alias("has_seller_report"),
        detail.alias("has_detail_report"), missing.alias("missing"),
    )


def branch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every requested run and branch: whether the run's day has each report."""
    reports, workbooks = (D.documents(read_table(spark, tables_dir, t)) for t in ("report_pages", "sheet_rows"))
    return _coverage(spark, tables_dir, reports, workbooks).drop("scope", "pos")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each requested run loads per branch: seller sales extracted and detail rows read."""
    pages, sheets = (read_table(spark, tables_dir, t) for t in ("report_pages", "sheet_rows"))
    # One row per delivery, which coverage and both counts read.
    reports = written_once(D.documents(pages), "delivered-reports")
    workbooks = written_once(D.documents(sheets, F.count_if(F.col("row_no") > 0).alias("rows")), "delivered-workbooks")
    cov = _coverage(spark, tables_dir, reports, workbooks)
    wanted = cov.where(F.col("scope") != SCOPE_DETAIL).select(
        "filial", F.col("run_date").alias("load_date")
    ).distinct()
    sales, _ = extract_sales(D.latest_documents(pages, wanted, reports))
    seller_rows = sales.groupBy("filial", F.col("load_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("_seller_rows")
    )
    last = F.max_by("rows", F.struct("arrival_ts", "doc_id"))
    detail_rows = workbooks.groupBy("filial", F.col("load_date").alias("run_date")).agg(last.alias("_detail_rows"))
    out = cov.join(seller_rows, ["filial", "run_date"], "left").join(detail_rows, ["filial", "run_date"], "left")
    return out.select(
        "run_id", "filial", "run_date",
        F.when(F.col("scope") == SCOPE_DETAIL, F.lit(0)).otherwise(F.coalesce("_seller_rows", F.lit(0)))
        .cast("bigint").alias("seller_rows"),
        F.coalesce("_detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
    )


def refresh_gold(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both flows, Bronze to Gold, for every branch every requested run names.

    Runs are applied in order of request time (ties by run id).  The seller
    flow extracts the latest report of each (branch, run day) and merges it
    into the seller history; the detail flow does the same with the latest
    workbook.  Histories stay separate per branch (``filial`` is part of every
    merge key) and dataset.  Returns ``(seller_gold, detail_gold)``.

    Runs for the same branch and day load the same delivery, so only the last of
    them counts and every row is read, extracted and merged once.
    """
    runs = read_table(spark, tables_dir, "run_requests")
    targets = resolve_profiles(runs).join(runs.select("run_id", "requested_at"), "run_id")

    def last_runs(wanted: DataFrame) -> DataFrame:
        last = wanted.groupBy("filial", F.col("run_date").alias("load_date")).agg(F.max(F.struct("requested_at", "run_id")).alias("_run"))
        return last.select("filial", "load_date", "_run.requested_at", "_run.run_id")

    full = last_runs(targets.where(F.col("scope") == SCOPE_FULL))
    sales, _ = extract_sales(D.latest_documents(read_table(spark, tables_dir, "report_pages"), full))
    loaded = M.with_sale_day(sales).join(full, ["filial", "load_date"]).select(*M.GOLD_COLUMNS, "requested_at", "run_id")
    seller_batches = written_once(loaded, "requested-sales")
    seller_gold = M.replace_days(history(spark, tables_dir), seller_batches, ts_col="requested_at", id_col="run_id")

    wanted = last_runs(targets)
    rows = W.delivery_rows(D.latest_documents(read_table(spark, tables_dir, "sheet_rows"), wanted))
    detail_gold = M.latest_batch_rows(rows.join(wanted, ["filial", "load_date"]), ts_col="requested_at", id_col="run_id")
    return seller_gold, detail_gold


def refresh_all_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold row counts per dataset, branch and business day after running every requested refresh."""
    seller_gold, detail_gold = refresh_gold(spark, tables_dir)
    seller = seller_gold.groupBy("filial", "sale_day").agg(F.count(F.lit(1)).alias("rows"))
    detail = detail_gold.groupBy("filial", "sale_day").agg(F.count(F.lit(1)).alias("rows"))
    return seller.select(F.lit(SELLER_DATASET).alias("dataset"), "*").unionByName(
        detail.select(F.lit(DETAIL_DATASET).alias("dataset"), "*")
    )
