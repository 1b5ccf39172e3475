"""Seller Gold: merging Silver batches into the history, and audits of the merge.

Query functions take ``(spark, tables_dir)`` and read ``seller_history``
(Gold before the batches) and ``seller_batches`` (Silver extraction runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.values import br_date, is_valid_br_date, parse_money, sale_day_key
from storeledger.operators import deliveries as D
from storeledger.operators import merge as M
from storeledger.operators.ranking import top_k_per_group
from storeledger.plans.reports import extract_sales
from storeledger.sources.lake import written_once
from storeledger.sources.tables import SELLER_COLUMNS, read_table

# Moment used by the registered point-in-time rebuild of the Gold table.
DEFAULT_AS_OF = "2025-10-01 00:00:00"
# Moment to which the registered synchronisation brings a copy of Gold made at DEFAULT_AS_OF.
SYNC_TO = "2026-01-01 00:00:00"
# Type of the batch apply-order key (load time, batch id).
ORDER_TYPE = "struct<ts:timestamp_ntz,id:string>"


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.with_sale_day(read_table(spark, tables_dir, "seller_history"))


def batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.with_batch_time(M.with_sale_day(read_table(spark, tables_dir, "seller_batches")))


def seller_gold(hist: DataFrame, batch: DataFrame) -> DataFrame:
    """Gold seller rows after applying every batch, in load order, to the history."""
    return M.replace_days(hist, batch, ts_col="batch_time")


def typed(gold: DataFrame) -> DataFrame:
    """Gold rows with typed business date and money, keeping the text columns."""
    return gold.select(
        *M.GOLD_COLUMNS,
        br_date(F.col("data_venda")).alias("sale_date"),
        parse_money(F.col("valor_total")).alias("amount"),
        parse_money(F.col("comissao_vendedor")).alias("seller_commission"),
        parse_money(F.col("comissao_supervisor")).alias("supervisor_commission"),
    )


def typed_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(seller_gold(history(spark, tables_dir), batches(spark, tables_dir)))


# ---------------------------------------------------------------- queries


def sellers_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold seller history after replacing whole business days with every Silver batch."""
    return seller_gold(history(spark, tables_dir), batches(spark, tables_dir))


def replay_merges_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batches applied one after the other in load order, in closed form.

    Folding the merges in order leaves, for each (filial, sale_day), the rows
    of the last batch that held it, else the untouched history rows.
    """
    return seller_gold(history(spark, tables_dir), batches(spark, tables_dir))


def latest_batch_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each branch and business day, all rows of the last batch that held it."""
    return M.latest_batch_rows(batches(spark, tables_dir), ts_col="batch_time").select(*M.GOLD_COLUMNS, "batch_id", "loaded_at")


def drop_reloaded_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose branch and day no batch reloads."""
    return M.drop_reloaded_days(history(spark, tables_dir), batches(spark, tables_dir)).select(*M.GOLD_COLUMNS)


def batch_sale_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business days each Silver batch replaces, per branch, with row counts."""
    sales = M.with_sale_day(read_table(spark, tables_dir, "seller_batches"))
    return sales.groupBy("batch_id", "filial", "sale_day").agg(F.count(F.lit(1)).alias("rows"))


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch merge and branch: rows removed, rows appended, days replaced, Gold size after."""
    return M.merge_counts(history(spark, tables_dir), batches(spark, tables_dir))


def gold_as_of_time(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    """Gold as it stood at ``as_of``: only batches loaded at or before it are applied, each whole."""
    batch = batches(spark, tables_dir).where(F.col("batch_time") <= F.to_timestamp_ntz(F.lit(as_of)))
    return seller_gold(history(spark, tables_dir), batch)


def gold_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as it stood at :data:`DEFAULT_AS_OF`, for audits."""
    return gold_as_of_time(spark, tables_dir, DEFAULT_AS_OF)


def gold_changes_between(spark: SparkSession, tables_dir: str, earlier: str, later: str) -> DataFrame:
    """Rows to insert into and delete from a copy of Gold made at ``earlier`` to bring it to ``later``."""
    moments = [F.to_timestamp_ntz(F.lit(moment)) for moment in (earlier, later)]
    return M.version_changes(history(spark, tables_dir), batches(spark, tables_dir), *moments)


def gold_sync_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that bring an outside copy of Gold from :data:`DEFAULT_AS_OF` to :data:`SYNC_TO`."""
    return gold_changes_between(spark, tables_dir, DEFAULT_AS_OF, SYNC_TO)


def canonical_sale_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every business-date text seen in seller data, with its day key and validity."""
    texts = (
        read_table(spark, tables_dir, "seller_history").select("data_venda")
        .unionByName(read_table(spark, tables_dir, "seller_batches").select("data_venda"))
        .distinct()
    )
    return texts.select(
        "data_venda", sale_day_key(F.col("data_venda")).alias("sale_day"),
        is_valid_br_date(F.col("data_venda")).alias("valid"),
    )


def typed_seller_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold seller rows with typed date and amounts next to the text columns."""
    return typed_gold(spark, tables_dir)


def invalid_sale_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold seller rows whose business date or money values cannot be typed."""
    t = typed_gold(spark, tables_dir)
    checks = [
        ("amount", "amount"),
        ("date", "sale_date"),
        ("seller_commission", "seller_commission"),
        ("supervisor_commission", "supervisor_commission"),
    ]
    problems = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in checks]), lambda x: x.isNotNull()
    )
    return t.select(*SELLER_COLUMNS, problems.alias("problems")).where(F.size("problems") > 0)


def sales_on_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales whose business day is the load day of their batch."""
    b = read_table(spark, tables_dir, "seller_batches")
    return b.where(br_date(F.col("data_venda")) == F.col("load_date")).select(*SELLER_COLUMNS, "batch_id", "load_date")


def gold_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five Gold seller rows of each branch, in day and sale-number order."""
    gold = sellers_to_gold(spark, tables_dir)
    order = [F.col("sale_day").asc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("numero_venda", "vendedor", "cliente", "tipo_venda", "data_venda", "valor_total",
                  "comissao_vendedor", "comissao_supervisor")
    ]
    top = top_k_per_group(gold, ["filial"], order, 5)
    return top.select(*M.GOLD_COLUMNS, F.col("pos").cast("int"))


def intraday_snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each reload changed a branch's day: sale numbers added and removed versus the previous batch.

    Each sale number counts for its own batch and for the next one of the
    day; one aggregate then tells numbers of both from those of only one.
    """
    b = batches(spark, tables_dir)
    per_batch = b.groupBy("filial", "sale_day", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(M.apply_order("batch_time")).alias("_order")
    )
    by_day = Window.partitionBy("filial", "sale_day").orderBy("_order")
    reload = F.struct("batch_id", F.lag("batch_id").over(by_day).alias("prev_batch_id"),
                      "rows", F.lag("rows").over(by_day).alias("prev_rows"))
    steps = per_batch.withColumn("own", reload).withColumn("next", F.lead("own").over(by_day)).alias("s")
    rows = b.select("filial", "sale_day", "batch_id", "numero_venda").alias("r")
    uses = F.explode(F.array(F.struct(F.col("s.own").alias("reload"), F.lit(True).alias("now")),
                             F.struct(F.col("s.next").alias("reload"), F.lit(False).alias("now")))).alias("use")
    used = rows.join(steps, M.same_day(rows, steps, ("batch_id",))).select("r.filial", "r.sale_day", "r.numero_venda", uses)
    numbers = (
        used.where("use.reload.prev_batch_id IS NOT NULL")
        .groupBy("filial", "sale_day", F.col("use.reload").alias("reload"), "numero_venda")
        .agg(F.bool_or("use.now").alias("now"), F.bool_or(~F.col("use.now")).alias("before"))
    )
    changes = numbers.groupBy("filial", "sale_day", "reload").agg(
        F.count_if(~F.col("before")).alias("added"), F.count_if(~F.col("now")).alias("removed")
    )
    return changes.select("filial", "sale_day", "reload.batch_id", "reload.prev_batch_id", "added", "removed",
                          "reload.rows", "reload.prev_rows")


def vanished_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that disappeared because a later reload of their day no longer held them.

    Gold holds the rows of a day's last batch, so a number vanished if that
    batch lacks it; days that no batch reloads lose nothing.
    """
    hist, batch = history(spark, tables_dir), batches(spark, tables_dir)
    sales = (
        hist.select("filial", "sale_day", "numero_venda", F.lit(None).cast(ORDER_TYPE).alias("_o"))
        .unionByName(batch.select("filial", "sale_day", "numero_venda", M.apply_order("batch_time").alias("_o")))
        .alias("s")
    )
    last = M.last_batch_per_day(batch, "batch_time").alias("d")
    numbers = sales.join(last, M.same_day(sales, last)).groupBy("s.filial", "s.sale_day", "s.numero_venda").agg(
        F.max("s._o").alias("_o"), F.bool_or(F.col("s._o.id") == F.col("d.batch_id")).alias("_stays")
    )
    return numbers.where(~F.coalesce("_stays", F.lit(False))).select(
        "filial", "sale_day", "numero_venda", F.col("_o.id").alias("last_batch_id")
    )


def delivered_sales(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Every sale of every delivered report with its ``sale_day`` and ``arrival_ts``, and the documents.

    ``keep`` names further columns of the classified lines to carry along.
    """
    pages = read_table(spark, tables_dir, "report_pages")
    docs = D.documents(pages)
    sales, _ = extract_sales(pages, docs=docs, keep=keep)
    dated = M.with_sale_day(sales.join(docs.select("doc_id", "arrival_ts"), "doc_id"))
    return dated.select(*M.GOLD_COLUMNS, "doc_id", "arrival_ts", *keep), docs


def delivered_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold seller rows rebuilt from the report text itself.

    Every delivered report in ``report_pages`` is extracted and applied, in
    order of arrival (ties by document), to the seller history, each
    replacing the business days it carries -- the batch form of the
    streaming refresh, from Bronze text to Gold.  The merge reads the sales
    three times, so they are extracted once and written.
    """
    batch = written_once(delivered_sales(spark, tables_dir)[0], "delivered-sales")
    return M.replace_days(history(spark, tables_dir), batch, ts_col="arrival_ts", id_col="doc_id")


def seller_load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seller report load: sales extracted, Gold rows removed, days replaced, the branch's size after.

    Reports are merged into the seller history in order of arrival.  Only
    the number of sales per report and day matters, so nothing is replayed.
    """
    sales, docs = delivered_sales(spark, tables_dir)
    runs = docs.select("doc_id", "filial", "load_date", "arrival_ts")
    log = M.merge_log(M.day_rows(history(spark, tables_dir)), sales, runs, "arrival_ts", "doc_id")
    return log.select("doc_id", "filial", "load_date", "arrival_ts", F.col("added").alias("extracted"), "removed", "days", "total")


def supervisor_commission_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly commission statement per supervisor and branch, from the delivered seller reports.

    Gold does not name the supervisor, so the seller line of each report section
    is read again.  A business day counts as its last delivery reported it.
    Sales are summed per delivery first, which leaves little to rank by arrival.
    """
    sales, _ = delivered_sales(spark, tables_dir, keep=("supervisor",))
    dated = sales.withColumn("month", F.date_format(br_date(F.col("data_venda")), "yyyy-MM"))
    per_delivery = dated.groupBy("filial", "sale_day", "month", "doc_id", "arrival_ts", "supervisor", "vendedor").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(parse_money(F.col("valor_total"))).alias("amount"),
        F.sum(parse_money(F.col("comissao_supervisor"))).alias("supervisor_commission"),
    )
    current = M.latest_sums(per_delivery, "arrival_ts", "doc_id").where("month IS NOT NULL")
    return current.groupBy("filial", "supervisor", "month").agg(
        F.count_distinct("vendedor").alias("sellers"),
        F.sum("sales").alias("sales"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("supervisor_commission").cast("decimal(28,2)").alias("supervisor_commission"),
    )
