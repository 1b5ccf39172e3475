"""Intercepted responses of a fetch session: telling reports from page assets.

While a report is fetched, every response of the session is captured
(HTML, scripts, JSON, the report itself).  A response is the seller report
when its content type says PDF or its body starts with ``%PDF``; the detail
workbook is recognised by the leading bytes of the legacy (``D0CF11E0``) or
zipped (``504B0304``) spreadsheet formats.  The first report of a session wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.branches import (
    DETAIL_DATASET,
    DETAIL_EXTENSION,
    DETAIL_FILE_STEM,
    SELLER_DATASET,
    SELLER_EXTENSION,
    SELLER_FILE_STEM,
    branch_slug,
    object_key,
)

# Leading bytes (hex) of the recognised payload formats.
PDF_MAGIC = "25504446"
XLS_MAGIC = "D0CF11E0"
XLSX_MAGIC = "504B0304"
PDF_CONTENT_TYPE = "application/pdf"


def magic(content: Column) -> Column:
    return F.hex(F.substring(content, 1, 4))


def is_pdf(content_type: Column, content: Column) -> Column:
    return F.coalesce(F.lower(content_type).contains(PDF_CONTENT_TYPE), F.lit(False)) | (magic(content) == PDF_MAGIC)


def payload_kind(content: Column) -> Column:
    m = magic(content)
    return (
        F.when(m == PDF_MAGIC, F.lit("pdf"))
        .when(m == XLS_MAGIC, F.lit("xls"))
        .when(m == XLSX_MAGIC, F.lit("xlsx"))
        .otherwise(F.lit("other"))
    )


def distinct_responses(captures: DataFrame) -> DataFrame:
    """One row per (capture_id, seq): repeated rows of a response are copies."""
    return captures.dropDuplicates(["capture_id", "seq"])


def classify_payloads(captures: DataFrame) -> DataFrame:
    """Kind and size of each response; bodies are read where they lie, only the findings are shuffled."""
    found = captures.select(
        "capture_id", "seq", is_pdf(F.col("content_type"), F.col("content")).alias("is_pdf"),
        payload_kind(F.col("content")).alias("kind"), F.length("content").cast("int").alias("bytes"),
    )
    return distinct_responses(found)


def first_pdf_per_capture(captures: DataFrame) -> DataFrame:
    """Per fetch session: the first PDF response (smallest seq), or none."""
    flagged = captures.select(
        "capture_id", "seq", "content_type", is_pdf(F.col("content_type"), F.col("content")).alias("_pdf")
    )
    return flagged.groupBy("capture_id").agg(
        F.min(F.when(F.col("_pdf"), F.struct("seq", "content_type"))).alias("_first"),
        F.count_distinct(F.when(F.col("_pdf"), F.col("seq"))).alias("pdfs"),
    ).select("capture_id", F.col("_first.seq").alias("seq"), "pdfs", F.col("_first.content_type").alias("content_type"))


def _first_matching(captures: DataFrame, match: Column) -> DataFrame:
    """The response with the smallest seq among those matching, per session.

    The choice is made on (capture_id, seq) only, then the chosen rows are
    fetched with a semi join, so no body travels through an aggregate.
    """
    chosen = captures.where(match).groupBy("capture_id").agg(F.min("seq").alias("seq"))
    picked = captures.join(chosen, ["capture_id", "seq"], "left_semi")
    return distinct_responses(picked)


def land_seller_reports(captures: DataFrame) -> DataFrame:
    """Bronze rows of the seller reports: the first PDF of each session under its dated key."""
    pdfs = _first_matching(captures, is_pdf(F.col("content_type"), F.col("content")))
    slug = branch_slug(F.col("profile"))
    day = F.to_date("captured_at")
    return pdfs.select(
        "capture_id", slug.alias("filial"), day.alias("load_date"), F.col("captured_at").alias("arrival_ts"),
        object_key(SELLER_DATASET, SELLER_FILE_STEM, SELLER_EXTENSION, slug, day).alias("object_key"), "content",
    )


def land_detail_workbooks(captures: DataFrame) -> DataFrame:
    """Bronze rows of the detail workbooks: the first workbook of each session, by leading bytes."""
    kind = payload_kind(F.col("content"))
    books = _first_matching(captures, kind.isin("xls", "xlsx"))
    slug = branch_slug(F.col("profile"))
    day = F.to_date("captured_at")
    return books.select(
        "capture_id", slug.alias("filial"), day.alias("load_date"), F.col("captured_at").alias("arrival_ts"),
        payload_kind(F.col("content")).alias("format"),
        object_key(DETAIL_DATASET, DETAIL_FILE_STEM, DETAIL_EXTENSION, slug, day).alias("object_key"), "content",
    )


def sessions_without(captures: DataFrame, landed: DataFrame) -> DataFrame:
    """Fetch sessions that produced no report, for the load log."""
    sessions = captures.groupBy("capture_id").agg(F.max("profile").alias("profile"),
                                                   F.min("captured_at").alias("started_at"))
    return sessions.join(landed.select("capture_id"), "capture_id", "left_anti")
