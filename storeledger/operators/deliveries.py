"""Delivered documents: which report a daily load reads, page inventories, late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.branches import branch_slug
from storeledger.functions.text import strip_ws


def with_branch(df: DataFrame, profile: str = "profile") -> DataFrame:
    """Add the branch slug ``filial`` of a raw branch-name column."""
    return df.withColumn("filial", branch_slug(F.col(profile)))


def documents(landing: DataFrame, *measures: Column) -> DataFrame:
    """One row per delivered document with its branch, load day and arrival.

    ``landing`` is ``report_pages`` or ``sheet_rows``.  A delivery belongs to
    one branch: when some of its rows lack the branch name, the name given
    on its other rows is used (null only when no row names one, which means
    the default branch).  ``measures`` are further aggregates of its rows.
    """
    per_doc = landing.groupBy("doc_id").agg(
        F.max("profile").alias("profile"), F.max("load_date").alias("load_date"),
        F.max("arrival_ts").alias("arrival_ts"), *measures,
    )
    return with_branch(per_doc)


def latest_arrival_per_day(landing: DataFrame) -> DataFrame:
    """Per (filial, load_date) the delivery that arrived last (ties: greatest doc_id).

    A plain aggregate: partial aggregation on the map side keeps a hot
    branch-day from landing whole in one task.
    """
    return latest_of(documents(landing))


def latest_of(docs: DataFrame) -> DataFrame:
    """The same from a table of deliveries, as ``documents`` returns it."""
    return docs.groupBy("filial", "load_date").agg(
        F.max(F.struct("arrival_ts", "doc_id")).alias("_last"),
        F.count_distinct("doc_id").alias("deliveries"),
    ).select(
        "filial",
        "load_date",
        F.col("_last.doc_id").alias("doc_id"),
        F.col("_last.arrival_ts").alias("arrival_ts"),
        "deliveries",
    )


def latest_documents(landing: DataFrame, days: DataFrame | None = None, docs: DataFrame | None = None) -> DataFrame:
    """Rows of ``landing`` that belong to the latest delivery of their branch and load day.

    ``days`` (``filial``, ``load_date``) restricts them to some days.  The
    branch is that of the whole delivery, so rows without one come along.
    ``docs`` is the table of deliveries, if there is one already.
    """
    chosen = latest_of(documents(landing) if docs is None else docs)
    if days is not None:
        chosen = chosen.join(days.select("filial", "load_date").distinct(), ["filial", "load_date"], "left_semi")
    chosen = chosen.select("doc_id")
    return landing.join(chosen, "doc_id", "left_semi")


def report_page_inventory(pages: DataFrame) -> DataFrame:
    """Per delivered report: pages, pages carrying text, and repeated page rows."""
    has_text = F.col("text").isNotNull() & (strip_ws(F.col("text")) != "")
    per_doc = pages.groupBy("doc_id").agg(
        F.max("profile").alias("profile"),
        F.max("load_date").alias("load_date"),
        F.max("arrival_ts").alias("arrival_ts"),
        F.count_distinct("page_no").alias("pages"),
        F.count_distinct(F.when(has_text, F.col("page_no"))).alias("text_pages"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return with_branch(per_doc).select(
        "doc_id",
        "filial",
        "load_date",
        "arrival_ts",
        "pages",
        "text_pages",
        (F.col("_rows") - F.col("pages")).alias("repeated_rows"),
    )


def late_arrivals(pages: DataFrame, sheets: DataFrame) -> DataFrame:
    """Deliveries that landed on a later calendar day than the day they were fetched for."""
    def late(docs: DataFrame, dataset: str) -> DataFrame:
        days = F.datediff(F.to_date("arrival_ts"), F.col("load_date"))
        return docs.where(days > 0).select(
            "doc_id", F.lit(dataset).alias("dataset"), "filial", "load_date", "arrival_ts",
            days.cast("int").alias("days_late"),
        )

    return late(documents(pages), "seller").unionByName(late(documents(sheets), "detail"))
