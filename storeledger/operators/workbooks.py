"""Detailed sales workbooks: headers, per-file column types and cell values.

A decoded workbook arrives as ``sheet_rows``: row 0 holds the headers, later
rows hold data; every cell is a struct ``(text, num, at)`` with at most one
field set (all null is a blank cell).  Headers differ between workbooks, so
the column set is data.

One aggregate per workbook (:func:`workbooks`) gives its branch, days and
header names as arrays; data rows then find their cells by position in those
arrays, row by row, without exploding or pivoting the cells.  Only column
typing, which must look at every cell, works on the long form
``(doc_id, row_no, col_no, cell)``.

A workbook whose headers normalise to an empty or repeated name is rejected
(it could not be written as a table), and one without a ``data`` column
cannot be merged by business day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.branches import branch_slug
from storeledger.functions.headers import header_name, header_text
from storeledger.functions.values import br_date, number_text

DATE_COLUMN = "data"
BRANCH_COLUMN = "filial"

KIND_NUMBER = "double"
KIND_DATETIME = "timestamp"
KIND_TEXT = "string"


def cell_kind(cell: Column) -> Column:
    return (
        F.when(cell.getField("num").isNotNull(), F.lit(KIND_NUMBER))
        .when(cell.getField("at").isNotNull(), F.lit(KIND_DATETIME))
        .when(cell.getField("text").isNotNull(), F.lit(KIND_TEXT))
    )


def cell_as_text(cell: Column) -> Column:
    """Any non-blank cell rendered as text."""
    return F.coalesce(
        cell.getField("text"),
        number_text(cell.getField("num")),
        F.date_format(cell.getField("at"), "yyyy-MM-dd HH:mm:ss"),
    )


def workbooks(sheets: DataFrame) -> DataFrame:
    """One row per delivered workbook.

    Columns: ``doc_id, filial, load_date, arrival_ts``; ``headers`` and
    ``names`` (header texts and normalised names in column order, empty
    when the workbook has no header row); ``collides`` (some name is empty
    or repeated) and ``has_date`` (a ``data`` column exists).  The branch is
    the workbook's non-null branch name (default when no row names one).
    """
    per_doc = sheets.groupBy("doc_id").agg(
        F.max("profile").alias("profile"),
        F.max("load_date").alias("load_date"),
        F.max("arrival_ts").alias("arrival_ts"),
        F.first(F.when(F.col("row_no") == 0, F.col("cells")), ignorenulls=True).alias("_head"),
    )
    head = F.coalesce(F.col("_head"), F.array().cast(per_doc.schema["_head"].dataType))
    with_names = per_doc.select(
        "doc_id", branch_slug(F.col("profile")).alias("filial"), "load_date", "arrival_ts",
        F.transform(head, lambda c: header_text(c)).alias("headers"),
        F.transform(head, lambda c, i: header_name(header_text(c), i)).alias("names"),
    )
    names = F.col("names")
    return with_names.select(
        "*",
        (F.exists(names, lambda n: n == "") | (F.size(F.array_distinct(names)) < F.size(names))).alias("collides"),
        F.array_contains(names, DATE_COLUMN).alias("has_date"),
    )


def header_cells(books: DataFrame) -> DataFrame:
    """One row per header cell: ``doc_id, col_no, header, name`` and the workbook columns."""
    return books.select(
        "doc_id", "filial", "load_date", "arrival_ts",
        F.posexplode(F.arrays_zip(F.col("headers").alias("header"), F.col("names").alias("name"))).alias(
            "col_no", "h"
        ),
    ).select("doc_id", "filial", "load_date", "arrival_ts", F.col("col_no").cast("int").alias("col_no"),
             F.col("h.header").alias("header"), F.col("h.name").alias("name"))


def data_cells(sheets: DataFrame) -> DataFrame:
    """One row per non-blank data cell: ``doc_id, row_no, col_no, cell, kind``."""
    cells = sheets.where(F.col("row_no") > 0).select(
        "doc_id", "row_no", F.posexplode("cells").alias("col_no", "cell")
    )
    return cells.select(
        "doc_id", "row_no", F.col("col_no").cast("int").alias("col_no"), "cell", cell_kind(F.col("cell")).alias("kind")
    ).where(F.col("kind").isNotNull())


def normalize_headers(sheets: DataFrame) -> DataFrame:
    """Every distinct non-blank header text with its normalised column name."""
    return header_cells(workbooks(sheets)).where(F.col("header").isNotNull()).select("header", "name").distinct()


def column_types(sheets: DataFrame) -> DataFrame:
    """Per (doc_id, col_no): the type the column's data cells take.

    ``double`` if all non-blank cells are numbers, ``timestamp`` if all are
    date-times, ``string`` otherwise (text, mixed kinds, or no value at all).
    """
    kinds = data_cells(sheets).groupBy("doc_id", "col_no").agg(
        F.count(F.when(F.col("kind") == KIND_NUMBER, 1)).alias("_n"),
        F.count(F.when(F.col("kind") == KIND_DATETIME, 1)).alias("_t"),
        F.count(F.when(F.col("kind") == KIND_TEXT, 1)).alias("_s"),
    )
    return kinds.select(
        "doc_id", "col_no",
        F.when((F.col("_n") > 0) & (F.col("_t") == 0) & (F.col("_s") == 0), F.lit(KIND_NUMBER))
        .when((F.col("_t") > 0) & (F.col("_n") == 0) & (F.col("_s") == 0), F.lit(KIND_DATETIME))
        .otherwise(F.lit(KIND_TEXT)).alias("type"),
    )


def infer_sheet_schema(sheets: DataFrame, books: DataFrame | None = None) -> DataFrame:
    """Per workbook column: header, name and the type its data cells take."""
    books = workbooks(sheets) if books is None else books
    return header_cells(books).join(column_types(sheets), ["doc_id", "col_no"], "left").select(
        "doc_id", "col_no", "header", "name", F.coalesce("type", F.lit(KIND_TEXT)).alias("type"), "filial",
        "load_date", "arrival_ts",
    )


def header_collisions(sheets: DataFrame) -> DataFrame:
    """Workbooks with an empty or repeated column name, naming the headers at fault."""
    cells = header_cells(workbooks(sheets).where("collides"))
    grouped = cells.groupBy("doc_id", "name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct("col_no", "header"))).alias("_cols"),
        F.first("filial").alias("filial"),
        F.first("load_date").alias("load_date"),
    )
    return grouped.where((F.col("name") == "") | (F.col("_n") >= 2)).select(
        "doc_id", "name", "filial", "load_date", F.col("_cols.header").alias("headers"),
    )


def missing_date_column(sheets: DataFrame) -> DataFrame:
    """Workbooks whose columns include no business-date column."""
    return workbooks(sheets).where(~F.col("has_date")).select(
        "doc_id", "filial", "load_date", F.col("names").alias("columns")
    )


def accepted_books(books: DataFrame, need_date: bool = False) -> DataFrame:
    """Workbooks that can be loaded: no header collision, and a date column if asked."""
    ok = books.where(~F.col("collides"))
    return ok.where("has_date") if need_date else ok


def cells_long(sheets: DataFrame) -> DataFrame:
    """Every non-blank data cell under a header, with its column name and branch.

    Workbooks with header collisions are skipped, and cells of a sheet
    column named ``filial`` are dropped: the branch comes from the delivery.
    """
    rows = book_rows(sheets, accepted_books(workbooks(sheets)))
    cells = rows.select(
        "doc_id", "filial", "load_date", "row_no",
        F.inline(F.arrays_zip(F.col("names").alias("name"), F.col("cells").alias("cell"))),
    ).where((F.col("name") != BRANCH_COLUMN) & cell_kind(F.col("cell")).isNotNull())
    return cells.select(
        "doc_id", "filial", "load_date", "row_no", "name",
        F.col("cell.text").alias("text"), F.col("cell.num").alias("num"), F.col("cell.at").alias("at"),
    )


def union_schema(sheets: DataFrame) -> DataFrame:
    """Union by name of the accepted workbooks' columns, with the type each widens to."""
    books = accepted_books(workbooks(sheets))
    schema = infer_sheet_schema(sheets, books).where(F.col("name") != BRANCH_COLUMN)
    per_name = schema.groupBy("name").agg(
        F.count_distinct("doc_id").alias("docs"), F.collect_set("type").alias("_types")
    ).select(
        "name",
        F.when(F.size("_types") == 1, F.col("_types")[0]).otherwise(F.lit(KIND_TEXT)).alias("type"),
        "docs",
    )
    branch = books.agg(F.count(F.lit(1)).alias("docs")).select(
        F.lit(BRANCH_COLUMN).alias("name"), F.lit(KIND_TEXT).alias("type"), "docs"
    )
    return per_name.unionByName(branch)


def day_of_cell(cell: Column) -> Column:
    """Business-day key of a ``data`` cell.

    A date-time gives its ISO day; text gives the ISO day of a valid
    dd/MM/yyyy date, else itself; a number its decimal text; blank null.
    """
    text = cell.getField("text")
    text_day = F.when(br_date(text).isNotNull(), F.date_format(br_date(text), "yyyy-MM-dd")).otherwise(text)
    return (
        F.when(cell.getField("at").isNotNull(), F.date_format(cell.getField("at"), "yyyy-MM-dd"))
        .when(text.isNotNull(), text_day)
        .when(cell.getField("num").isNotNull(), number_text(cell.getField("num")))
    )


def cell_named(name: str) -> Column:
    """The cell of a data row under the column ``name`` (null when absent or beyond the row)."""
    pos = F.array_position(F.col("names"), name)
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))


def book_rows(sheets: DataFrame, books: DataFrame) -> DataFrame:
    """Data rows of the given workbooks with the workbook columns attached (``names`` included)."""
    rows = sheets.where(F.col("row_no") > 0).select("doc_id", "row_no", "cells")
    return rows.join(books.select("doc_id", "filial", "load_date", "arrival_ts", "names"), "doc_id")


def delivery_rows(sheets: DataFrame, keep_names: tuple[str, ...] = ()) -> DataFrame:
    """Data rows of the deliveries the Gold merge accepts, with branch and business day.

    One row per data row: ``doc_id, row_no, filial, load_date, arrival_ts,
    sale_day`` plus one struct column per name in ``keep_names`` holding that
    cell (null when blank or absent).
    """
    rows = book_rows(sheets, accepted_books(workbooks(sheets), need_date=True))
    return rows.select(
        "doc_id", "row_no", "filial", "load_date", "arrival_ts",
        day_of_cell(cell_named(DATE_COLUMN)).alias("sale_day"),
        *[cell_named(n).alias(n) for n in keep_names],
    )
