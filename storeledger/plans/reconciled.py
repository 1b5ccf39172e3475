"""Seller sales including those the standard extraction loses, and a Gold table of reports that add up.

The standard extraction drops returns (negative amounts), sale types with
accents, sales without a customer and those between a total and the next
seller.  Here every sale line counts, and a report's printed grand total
tells whether all of it was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.text import WS, compact_upper, first_column, strip_ws
from storeledger.functions.values import parse_money
from storeledger.operators import deliveries as D
from storeledger.operators import merge as M
from storeledger.operators import reports as R
from storeledger.plans.gold import history
from storeledger.sources.lake import written_once
from storeledger.sources.tables import read_table

_AMOUNT = r"(R\$" + WS + "*-?" + WS + r"*[\p{Nd}.,]+)"
# Customer (may be missing), type, date, number and three amounts, parted by white space.
COMPLETE_SALE_PATTERN = (
    "(?s)^(?:(.*?)" + WS + r"+)?([\p{L}\-]+)" + WS + r"+(\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4})" + WS + r"+(\p{Nd}+)"
    + (WS + "+" + _AMOUNT) * 3 + "$"
)
SELLER_HEADING = "VENDEDOR SUPERVISOR"
# A line with one of these never names a seller; the letterhead of the layout is added.
NEVER_A_SELLER = ("TOTAL", "CNPJ")
GRAND_TOTAL = "TOTAL GERAL:"

MONEY_COLUMNS = ["amount", "seller_commission", "supervisor_commission"]
RECONCILED_COLUMNS = ["vendedor", "cliente", "tipo_venda", "data_venda", "numero_venda", *MONEY_COLUMNS, "filial", "sale_day", "doc_id"]


def complete_lines(pages: DataFrame, layout: R.ReportLayout = R.AURORA_LAYOUT) -> DataFrame:
    """Report lines with ``sale`` (the seven fields as text, null if the line is none) and ``vendedor``.

    A seller is named by the first line after a seller heading that is
    neither a sale nor boilerplate, and holds until the next one.  Lines also
    keep what the standard classification says of them.
    """
    lines = R.classify_lines(R.explode_lines(pages), layout)
    text, separator = F.col("text"), "\u0001"
    replaced = F.regexp_replace(text, COMPLETE_SALE_PATTERN, separator.join(f"${i}" for i in range(1, 8)))
    sale = F.when(text.contains("R$") & (replaced != text), F.split(replaced, separator))
    upper = F.upper(text)
    boilerplate = F.lit(False)
    for word in (*NEVER_A_SELLER, *layout.letterhead_words):
        boilerplate = boilerplate | upper.contains(word)
    parsed = lines.select("*", sale.alias("sale"), (compact_upper(text) == SELLER_HEADING).alias("_heading"), boilerplate.alias("_boilerplate"))

    in_document = Window.partitionBy("doc_id").orderBy("page_no", "line_no")
    before = in_document.rowsBetween(Window.unboundedPreceding, -1)
    candidate = F.col("sale").isNull() & ~F.col("_heading") & ~F.col("_boilerplate")
    awaited = F.last(F.when(F.col("_heading"), True).when(candidate, False), ignorenulls=True).over(before)
    named = parsed.withColumn("_name", F.when(F.coalesce(awaited, F.lit(False)) & candidate, first_column(text)))
    seller = F.last("_name", ignorenulls=True).over(in_document.rowsBetween(Window.unboundedPreceding, 0))
    return named.select(*lines.columns, "sale", F.coalesce(seller, F.lit(layout.unknown_seller)).alias("vendedor"))


def _sale_columns() -> list[Column]:
    """The fields of a sale line; the customer is whatever precedes the last six, null if nothing does."""
    sale = F.col("sale")
    customer = strip_ws(F.array_join(F.slice(sale, F.lit(1), F.size(sale) - 6), "\u0001"))
    texts = [F.element_at(sale, i).alias(name) for i, name in ((-6, "tipo_venda"), (-5, "data_venda"), (-4, "numero_venda"))]
    money = [parse_money(F.element_at(sale, i - 3)).alias(name) for i, name in enumerate(MONEY_COLUMNS)]
    return [F.nullif(customer, F.lit("")).alias("cliente"), *texts, *money]


def complete_report_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale of the delivered reports, and whether the standard extraction loses it (``recovered``)."""
    pages = read_table(spark, tables_dir, "report_pages")
    sales = complete_lines(pages).where("sale IS NOT NULL").join(D.documents(pages).select("doc_id", "filial", "load_date"), "doc_id")
    return sales.select("doc_id", "page_no", "line_no", "filial", "load_date", "vendedor", *_sale_columns(), (~F.col("kept")).alias("recovered"))


def grand_total_checks(lines: DataFrame) -> DataFrame:
    """Per report: the printed grand total, the sum extracted, and whether the report ``adds_up``.

    A report with no grand total, several, or an amount that cannot be read
    does not add up.  The others can be kept aside for review with both sums.
    """
    is_total = F.regexp_replace(F.upper("text"), WS + "+", " ").contains(GRAND_TOTAL)
    amount = parse_money(F.element_at("sale", -3))
    last = F.regexp_extract(F.substring_index("text", "R$", -1), "^" + WS + "*(-?" + WS + r"*[\p{Nd}.,]+)", 1)
    printed = F.when(F.contains("text", F.lit("R$")), parse_money(last))
    per_report = lines.groupBy("doc_id").agg(
        F.count_if(is_total).alias("_totals"),
        F.max(F.when(is_total, printed)).alias("printed"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("extracted"),
        F.count_if(F.col("sale").isNotNull() & amount.isNull()).alias("_unreadable"),
    )
    adds_up = (F.col("_totals") == 1) & (F.col("_unreadable") == 0) & (F.col("printed") == F.col("extracted"))
    return per_report.select("doc_id", "printed", "extracted", F.coalesce(adds_up, F.lit(False)).alias("adds_up"))


def reconciled_sales_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold seller sales from the complete extraction, merging only reports that add up to their grand total.

    A report that does not leaves its days as they were.
    """
    pages = read_table(spark, tables_dir, "report_pages")
    lines = complete_lines(pages).where(F.col("sale").isNotNull() | F.upper("text").contains("TOTAL"))
    lines = written_once(lines.select("doc_id", "text", "sale", "vendedor"), "complete-lines")
    sound = grand_total_checks(lines).where("adds_up").select("doc_id")
    docs = D.documents(pages).join(sound, "doc_id").select("doc_id", "filial", "arrival_ts")
    sales = lines.where("sale IS NOT NULL").join(docs, "doc_id").select("doc_id", "filial", "arrival_ts", "vendedor", *_sale_columns())
    past = history(spark, tables_dir).select(
        "*", *[parse_money(F.col(c)).alias(name) for c, name in zip(("valor_total", "comissao_vendedor", "comissao_supervisor"), MONEY_COLUMNS, strict=True)]
    )
    return M.replace_days(past, M.with_sale_day(sales), ts_col="arrival_ts", id_col="doc_id", columns=RECONCILED_COLUMNS)
