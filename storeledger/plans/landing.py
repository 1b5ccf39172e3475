"""Bronze landing jobs: payload classification, report landing, branch slugs and object keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.branches import (
    DETAIL_DATASET,
    DETAIL_EXTENSION,
    DETAIL_FILE_STEM,
    SELLER_DATASET,
    SELLER_EXTENSION,
    SELLER_FILE_STEM,
    branch_prefix,
    branch_slug,
    object_key,
)
from storeledger.operators import payloads as P
from storeledger.operators import workbooks as W
from storeledger.operators.deliveries import documents
from storeledger.operators.merge import day_spans
from storeledger.plans.gold import delivered_sales
from storeledger.sources.tables import read_table


def _captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "captures")


def classify_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every intercepted response classified as pdf, xls, xlsx or other."""
    return P.classify_payloads(_captures(spark, tables_dir))


def first_pdf_per_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report each fetch session produced: its first PDF response, or none."""
    return P.first_pdf_per_capture(_captures(spark, tables_dir))


def land_seller_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's first seller-report PDF as a Bronze row under its dated object key."""
    return P.land_seller_reports(_captures(spark, tables_dir))


def land_detail_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's first detail workbook as a Bronze row under its dated object key."""
    return P.land_detail_workbooks(_captures(spark, tables_dir))


def branch_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw branch name seen in the landings, with its slug and storage prefix."""
    names = (
        read_table(spark, tables_dir, "report_pages").select("profile")
        .unionByName(read_table(spark, tables_dir, "sheet_rows").select("profile"))
        .unionByName(_captures(spark, tables_dir).select("profile"))
        .distinct()
    )
    slug = branch_slug(F.col("profile"))
    return names.select("profile", slug.alias("filial"), branch_prefix(slug).alias("prefix"))


def bronze_object_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Bronze object key of every delivered report and workbook."""
    def keys(df: DataFrame, dataset: str, stem: str, ext: str) -> DataFrame:
        docs = documents(df)
        return docs.select(
            "doc_id", F.lit(dataset).alias("dataset"), "filial", "load_date",
            object_key(dataset, stem, ext, F.col("filial"), F.col("load_date")).alias("object_key"),
        )

    return keys(read_table(spark, tables_dir, "report_pages"), SELLER_DATASET, SELLER_FILE_STEM, SELLER_EXTENSION
                ).unionByName(
        keys(read_table(spark, tables_dir, "sheet_rows"), DETAIL_DATASET, DETAIL_FILE_STEM, DETAIL_EXTENSION)
    )


def superseded_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: the Gold days it brought, those it still supplies, and when the last one was replaced.

    A delivery that supplies no day any more needs no fast storage.  Reports
    and workbooks replace deliveries of their own kind only.
    """
    def of_kind(docs: DataFrame, rows: DataFrame, dataset: str) -> DataFrame:
        days = day_spans(rows.select("doc_id", "filial", "sale_day", "arrival_ts").distinct()).groupBy("doc_id").agg(
            F.count(F.lit(1)).alias("days"), F.count_if(F.col("replaced_at").isNull()).alias("current_days"),
            F.max("replaced_at").alias("_last"),
        )
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("days", "current_days")]
        return docs.join(days, "doc_id", "left").select(
            F.lit(dataset).alias("dataset"), "doc_id", "filial", "load_date", "arrival_ts", *counts,
            F.when(F.col("current_days") == 0, F.col("_last")).alias("superseded_at"),
        )

    sales, reports = delivered_sales(spark, tables_dir)
    sheets = read_table(spark, tables_dir, "sheet_rows")
    return of_kind(reports, sales, "seller").unionByName(of_kind(documents(sheets), W.delivery_rows(sheets), "detail"))
