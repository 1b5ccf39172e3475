"""Detailed-sales jobs: workbook audits, Silver detail rows and the Gold detail table.

Query functions take ``(spark, tables_dir)`` and read ``sheet_rows`` (decoded
first sheets of the delivered workbooks).  Deliveries replace whole business
days per branch, in order of arrival (ties by ``doc_id``), so each day keeps
only its latest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.values import digits, number_text
from storeledger.operators import workbooks as W
from storeledger.operators.merge import apply_order, latest_batch_rows, latest_sums, merge_log
from storeledger.plans.gold import batches, history, seller_gold
from storeledger.sources.tables import read_table

AMOUNT_COLUMN = "valor_total_r"
QUANTITY_COLUMN = "qtd"
NUMBER_COLUMN = "n_venda"
PRODUCT_COLUMN = "descri_o"


def _sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct workbook header with its snake-case column name."""
    return W.normalize_headers(_sheets(spark, tables_dir))


def infer_sheet_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered workbook: column names and the type each column takes."""
    return W.infer_sheet_schema(_sheets(spark, tables_dir)).select("doc_id", "col_no", "header", "name", "type")


def header_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks rejected because headers normalise to an empty or repeated name."""
    return W.header_collisions(_sheets(spark, tables_dir))


def missing_date_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks without the business-date column the merge replaces by."""
    return W.missing_date_column(_sheets(spark, tables_dir))


def detail_cells_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workbook data cell as (branch, row, column name, typed value)."""
    return W.cells_long(_sheets(spark, tables_dir))


def detail_union_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Gold detail schema: union by name of all workbook columns and their widened types."""
    return W.union_schema(_sheets(spark, tables_dir))


def _day_deliveries(sheets: DataFrame) -> DataFrame:
    """Per (filial, sale_day, delivery): row count and sums, with the delivery's apply order."""
    rows = W.delivery_rows(sheets, (AMOUNT_COLUMN, QUANTITY_COLUMN))
    return rows.groupBy("filial", "sale_day", "doc_id").agg(
        F.max(apply_order("arrival_ts", "doc_id")).alias("_order"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(AMOUNT_COLUMN).getField("num")).alias("amount"),
        F.sum(F.col(QUANTITY_COLUMN).getField("num")).alias("quantity"),
    )


def _winning_days(sheets: DataFrame) -> DataFrame:
    """Per (filial, sale_day) the figures of the last delivery holding it.

    Figures are aggregated per delivery first, so picking the winner is one
    more aggregate and needs no join back to the rows.
    """
    per = _day_deliveries(sheets)
    best = per.groupBy("filial", "sale_day").agg(
        F.max(F.struct("_order", "doc_id", "rows", "amount", "quantity")).alias("_w")
    )
    return best.select(
        "filial", "sale_day", F.col("_w.doc_id").alias("doc_id"), F.col("_w.rows").cast("bigint").alias("rows"),
        F.col("_w.amount").alias("amount"), F.col("_w.quantity").alias("quantity"),
    )


def detail_gold_day_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each branch and business day of Gold detail, the delivery that supplies it."""
    return _winning_days(_sheets(spark, tables_dir)).select("filial", "sale_day", "doc_id", "rows")


def detail_daily_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold detail amount and quantity per branch and business day."""
    return _winning_days(_sheets(spark, tables_dir)).select("filial", "sale_day", "rows", "amount", "quantity")


def detail_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workbook load: rows read, Gold rows removed, days replaced, the branch's size after, or why it was rejected.

    A rejected workbook keeps its place in the order and leaves the branch's
    size as it was.
    """
    sheets = _sheets(spark, tables_dir)
    status = F.when(F.col("collides"), "bad_headers").when(~F.col("has_date"), "no_date_column").otherwise("merged")
    books = W.workbooks(sheets).select("doc_id", "filial", "load_date", "arrival_ts", status.alias("status"))
    rows_read = sheets.groupBy("doc_id").agg(F.count_if(F.col("row_no") > 0).alias("rows_read"))
    rows = W.delivery_rows(sheets)
    no_days = spark.createDataFrame([], "filial string, sale_day string, rows long")
    log = merge_log(no_days, rows, books.join(rows_read, "doc_id"), "arrival_ts", "doc_id")
    return log.select("doc_id", "filial", "load_date", "arrival_ts", "status", "rows_read", "removed", "days", "total")


def product_sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly quantity and amount sold per product and branch, from the Gold detail history.

    Rows are summed per delivery, day and product first; the last delivery of
    each day is then picked among those sums.
    """
    rows = W.delivery_rows(_sheets(spark, tables_dir), (PRODUCT_COLUMN, QUANTITY_COLUMN, AMOUNT_COLUMN))
    per_delivery = rows.groupBy("filial", "sale_day", "doc_id", "arrival_ts", PRODUCT_COLUMN).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col(QUANTITY_COLUMN).getField("num")).alias("quantity"),
        F.sum(F.col(AMOUNT_COLUMN).getField("num")).alias("amount"),
    )
    gold = latest_sums(per_delivery, "arrival_ts", "doc_id")
    day = F.when(F.col("sale_day").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("sale_day", "yyyy-MM-dd"))
    product = W.cell_as_text(F.col(PRODUCT_COLUMN)).alias("product")
    return gold.where(day.isNotNull()).groupBy("filial", F.substring("sale_day", 1, 7).alias("month"), product).agg(
        F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
    )


def _detail_numbers(sheets: DataFrame) -> DataFrame:
    """Sale numbers of the Gold detail rows per branch and day (null where a row has none).

    Numbers are made distinct per delivery first; the winning delivery of
    each day is then found from that same distinct table, so the workbook
    rows are read and shuffled once.
    """
    rows = W.delivery_rows(sheets, (NUMBER_COLUMN,))
    cell = F.col(NUMBER_COLUMN)
    num = cell.getField("num")
    number = digits(F.coalesce(number_text(num), cell.getField("text")))
    numbers = rows.select("filial", "sale_day", "doc_id", "arrival_ts", number.alias("number")).distinct()
    winners = numbers.groupBy("filial", "sale_day").agg(F.max(F.struct("arrival_ts", "doc_id")).alias("_w")).select(
        "filial", "sale_day", F.col("_w.doc_id").alias("doc_id")
    )
    gold_numbers = numbers.alias("r").join(
        winners.alias("w"),
        (F.col("r.filial") == F.col("w.filial"))
        & F.col("r.sale_day").eqNullSafe(F.col("w.sale_day"))
        & (F.col("r.doc_id") == F.col("w.doc_id")),
        "left_semi",
    )
    return gold_numbers.select("filial", "sale_day", "number")


def cross_flow_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale numbers of the seller report matched against the detailed report, per branch and day."""
    seller = seller_gold(history(spark, tables_dir), batches(spark, tables_dir)).select(
        "filial", "sale_day", digits(F.col("numero_venda")).alias("number"), F.lit(1).alias("_s"),
        F.lit(0).alias("_d"),
    )
    detail = _detail_numbers(_sheets(spark, tables_dir)).select(
        "filial", "sale_day", "number", F.lit(0).alias("_s"), F.lit(1).alias("_d")
    )
    both = seller.unionByName(detail)
    per_number = both.groupBy("filial", "sale_day", "number").agg(F.max("_s").alias("_s"), F.max("_d").alias("_d"))
    has = F.col("number").isNotNull()
    return per_number.groupBy("filial", "sale_day").agg(
        F.count(F.when(has & (F.col("_s") == 1), 1)).alias("seller_numbers"),
        F.count(F.when(has & (F.col("_d") == 1), 1)).alias("detail_numbers"),
        F.count(F.when(has & (F.col("_s") == 1) & (F.col("_d") == 1), 1)).alias("matched"),
        F.count(F.when(has & (F.col("_s") == 1) & (F.col("_d") == 0), 1)).alias("only_seller"),
        F.count(F.when(has & (F.col("_s") == 0) & (F.col("_d") == 1), 1)).alias("only_detail"),
    )


# ---------------------------------------------------------------- Silver and Gold detail rows


def silver_columns(sheets: DataFrame) -> list[tuple[str, str]]:
    """The union schema as ``[(name, type), ...]`` (sheet columns only, sorted by name).

    This is the only value brought to the driver: one small row per distinct
    column name, needed to declare the wide Silver schema.
    """
    rows = W.union_schema(sheets).where(F.col("name") != W.BRANCH_COLUMN).select("name", "type").collect()
    return sorted((r["name"], r["type"]) for r in rows)


def placed_rows(sheets: DataFrame, columns: list[tuple[str, str]], need_date: bool = False) -> DataFrame:
    """Data rows of the accepted workbooks, with ``places``: where in its ``cells`` each of ``columns`` stands.

    Places are found once per workbook, so a row only looks its cells up.
    """
    books = W.accepted_books(W.workbooks(sheets), need_date=need_date)

    def place(name):
        return (F.array_position("names", name) - 1).cast("int")

    placed = books.select(
        "doc_id", "filial", "load_date", "arrival_ts", place(F.lit(W.DATE_COLUMN)).alias("_date"),
        F.transform(F.array(*[F.lit(name) for name, _ in columns]).cast("array<string>"), place).alias("places"),
    )
    rows = sheets.where(F.col("row_no") > 0).select("doc_id", "row_no", "cells").join(placed, "doc_id")
    return rows.withColumn("sale_day", W.day_of_cell(F.get("cells", F.col("_date")))).drop("_date")


def wide(rows: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One column per union name, from rows of :func:`placed_rows`.

    Values take the widened type: numbers stay double, date-times stay
    timestamps, and a column whose type differs between workbooks becomes
    text.  ``filial`` is the branch slug of the delivery.  Names of sheet
    columns never begin with ``_``, so the delivery's own columns do:
    ``_doc_id, _row_no, _load_date, _arrival_ts, _sale_day``.
    """
    def typed(place: int, kind: str):
        cell = F.get("cells", F.get("places", F.lit(place)))
        if kind == W.KIND_NUMBER:
            return cell.getField("num")
        if kind == W.KIND_DATETIME:
            return cell.getField("at")
        return W.cell_as_text(cell)

    own = ["doc_id", "row_no", "load_date", "arrival_ts", "sale_day"]
    return rows.select(
        *[F.col(c).alias(f"_{c}") for c in own], *[typed(i, kind).alias(name) for i, (name, kind) in enumerate(columns)], "filial"
    )


def detail_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver detail rows of every delivered workbook, with normalised headers and the branch."""
    sheets = _sheets(spark, tables_dir)
    columns = silver_columns(sheets)
    return wide(placed_rows(sheets, columns), columns)


def detail_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold detail rows: for each branch and business day, the rows of its latest delivery."""
    sheets = _sheets(spark, tables_dir)
    columns = silver_columns(sheets)
    rows = placed_rows(sheets, columns, need_date=True)
    return wide(latest_batch_rows(rows, ts_col="arrival_ts", id_col="doc_id"), columns)
