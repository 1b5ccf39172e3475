"""Seller-report jobs: from decoded report pages to Silver sale rows, and report audits.

Every function here takes ``(spark, tables_dir)`` -- the folder holding the
landing tables -- and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.text import second_column
from storeledger.operators import deliveries as D
from storeledger.operators import reports as R
from storeledger.sources.tables import SALE_FIELDS, read_table

SILVER_SELLER_COLUMNS = [
    "vendedor", "cliente", "tipo_venda", "data_venda", "numero_venda", "valor_total",
    "comissao_vendedor", "comissao_supervisor", "filial", "load_date", "doc_id", "page_no", "line_no",
]


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_pages")


def extract_sales(pages: DataFrame, layout: R.ReportLayout = R.AURORA_LAYOUT, docs: DataFrame | None = None,
                  keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Classify the lines of ``pages`` and return ``(sales, classified_lines)``.

    ``sales`` has one row per kept sale line, in the Silver seller layout,
    with ``filial`` derived from the document's branch name.  ``docs``
    (``doc_id, filial, load_date``) may be given when already known; ``keep``
    names further columns of the classified lines or of ``docs`` to carry along.
    """
    lines = R.explode_lines(pages)
    classified = R.classify_lines(lines, layout)
    sales = R.with_sale_fields(classified.where("kept"), only=F.lit(True))
    docs = D.documents(pages) if docs is None else docs
    docs = docs.select("doc_id", "filial", "load_date", *[c for c in keep if c in docs.columns and c not in sales.columns])
    sales = sales.join(docs, "doc_id").select(
        F.col("seller").alias("vendedor"), *SALE_FIELDS, "filial", "load_date", "doc_id", "page_no", "line_no", *keep
    )
    return sales, classified


def seller_silver_rows(pages: DataFrame, layout: R.ReportLayout = R.AURORA_LAYOUT) -> DataFrame:
    """Silver seller rows of the latest delivery of each branch and load day."""
    latest = D.latest_arrival_per_day(pages).select("doc_id", "filial", "load_date")
    chosen = pages.join(latest.select("doc_id"), "doc_id", "left_semi")
    sales, _ = extract_sales(chosen, layout, docs=latest)
    return sales


# ---------------------------------------------------------------- queries


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded report page split into ordered, trimmed, non-blank lines."""
    return R.report_lines(_pages(spark, tables_dir))


def sale_line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report line matching the sale grammar, parsed into its seven fields."""
    return R.sale_line_fields(_pages(spark, tables_dir))


def classify_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report line labelled with the section state machine."""
    return R.classify_report_lines(_pages(spark, tables_dir))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.classify_lines(R.explode_lines(_pages(spark, tables_dir)))


def seller_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller section a report opens, with the number of sales it keeps."""
    return R.seller_sections(_classified(spark, tables_dir)).drop("text")


def dropped_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that look like sales but are not extracted, with the reason, for review."""
    return R.dropped_sale_lines(_classified(spark, tables_dir))


def report_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed section totals compared with the sum of the extracted sales."""
    return R.report_total_reconciliation(_classified(spark, tables_dir))


def seller_supervisor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which supervisor each seller reports to, from the seller heading lines."""
    pages = _pages(spark, tables_dir)
    sections = R.seller_sections(R.classify_lines(R.explode_lines(pages)))
    branches = D.documents(pages).select("doc_id", "filial")
    return (
        sections.join(branches, "doc_id")
        .groupBy("filial", "seller", second_column(F.col("text")).alias("supervisor"))
        .agg(F.count(F.lit(1)).alias("sections"))
    )


def preview_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 35 raw lines of page one of every report, for inspection."""
    return R.preview_lines(_pages(spark, tables_dir), 35)


def report_page_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered report: its pages, the pages with text, and repeated page rows."""
    return D.report_page_inventory(_pages(spark, tables_dir))


def latest_arrival_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and load day, the report delivery that the daily load reads."""
    return D.latest_arrival_per_day(_pages(spark, tables_dir))


def distinct_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report landing with repeated page rows removed."""
    return R.distinct_pages(_pages(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that landed after the day they were fetched for."""
    return D.late_arrivals(_pages(spark, tables_dir), read_table(spark, tables_dir, "sheet_rows"))


def delivery_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and load day: seller reports and workbooks delivered, and when the last of each landed.

    Days with only one kind of delivery show zero for the other, so gaps in
    the portal's deliveries stand out.
    """
    def per_day(docs: DataFrame, kind: str) -> DataFrame:
        return docs.groupBy("filial", "load_date").agg(
            F.count(F.lit(1)).alias(f"{kind}_deliveries"), F.max("arrival_ts").alias(f"last_{kind}_arrival")
        )

    seller = per_day(D.documents(_pages(spark, tables_dir)), "seller")
    detail = per_day(D.documents(read_table(spark, tables_dir, "sheet_rows")), "detail")
    both = seller.join(detail, ["filial", "load_date"], "full")
    return both.select(
        "filial", "load_date",
        F.coalesce("seller_deliveries", F.lit(0)).alias("seller_deliveries"),
        F.coalesce("detail_deliveries", F.lit(0)).alias("detail_deliveries"),
        "last_seller_arrival", "last_detail_arrival",
    )


def sellers_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver seller rows: the latest report of each branch and load day, one row per sale."""
    return seller_silver_rows(_pages(spark, tables_dir))


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows extracted per branch and load day, with the document read."""
    pages = _pages(spark, tables_dir)
    chosen = D.latest_arrival_per_day(pages).select("filial", "load_date", "doc_id")
    counts = seller_silver_rows(pages).groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    return chosen.join(counts, "doc_id", "left").select(
        "filial", "load_date", "doc_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def unknown_seller_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report, the extracted sales that could not be attributed to a seller."""
    rows = seller_silver_rows(_pages(spark, tables_dir))
    per_doc = rows.groupBy("doc_id", "filial", "load_date").agg(
        F.count(F.when(F.col("vendedor") == R.UNKNOWN_SELLER, 1)).alias("unknown"),
        F.count(F.lit(1)).alias("total"),
    )
    return per_doc.where(F.col("unknown") > 0)


def backfill_range(pages: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """Silver seller rows for the load days from ``from_day`` to ``to_day`` (inclusive)."""
    in_range = pages.where(F.col("load_date").between(F.to_date(F.lit(from_day)), F.to_date(F.lit(to_day))))
    return seller_silver_rows(in_range)


# Load days rebuilt by the registered backfill: the first quarter of 2025.
BACKFILL_FROM = "2025-01-01"
BACKFILL_TO = "2025-03-31"


def backfill_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver seller rows rebuilt for the load days of :data:`BACKFILL_FROM` .. :data:`BACKFILL_TO`."""
    return backfill_range(_pages(spark, tables_dir), BACKFILL_FROM, BACKFILL_TO)
