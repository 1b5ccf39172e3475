"""Sales reports over the typed Gold seller table.

All reports read the final Gold seller rows (after every intraday reload) with
typed date and money (:func:`storeledger.plans.gold.typed_gold`).  Sums skip
nulls and are null when nothing is summed; text keys compare exactly.
Reports aggregate first and only then apply windows, so every window runs
over one small row per group rather than over the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.operators.ranking import top_k_per_group
from storeledger.plans.gold import typed_gold

SUM_TYPE = "decimal(28,2)"


def _sums() -> list:
    return [
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("amount"),
        F.sum("seller_commission").alias("seller_commission"),
        F.sum("supervisor_commission").alias("supervisor_commission"),
    ]


def _month(col: str = "sale_date"):
    return F.date_format(F.col(col), "yyyy-MM")


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_gold(spark, tables_dir).where(F.col("sale_date").isNotNull())


def _ratio(num, den):
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


def sales_by_branch_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales and commissions per branch and seller after all intraday reloads."""
    return typed_gold(spark, tables_dir).groupBy("filial", "vendedor").agg(*_sums())


def delivered_sales_by_branch_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and commissions per branch and seller, computed from the delivered report text.

    Same figures as :func:`sales_by_branch_seller`, but over the Gold rebuilt
    from every delivered report applied in arrival order (see
    :func:`storeledger.plans.gold.delivered_gold`).
    """
    from storeledger.plans.gold import delivered_gold, typed

    return typed(delivered_gold(spark, tables_dir)).groupBy("filial", "vendedor").agg(*_sums())


def daily_branch_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per branch: count, amount, commissions and distinct customers."""
    return typed_gold(spark, tables_dir).groupBy("filial", "sale_day").agg(
        *_sums(), F.count_distinct("cliente").alias("customers")
    )


def seller_commission_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly commission statement per seller and branch."""
    return _dated(spark, tables_dir).groupBy("filial", "vendedor", _month().alias("month")).agg(*_sums())


def sale_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sale type in a branch's sales amount."""
    per_type = typed_gold(spark, tables_dir).groupBy("filial", "tipo_venda").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount")
    )
    total = F.sum("amount").over(Window.partitionBy("filial"))
    return per_type.select("filial", "tipo_venda", "sales", "amount", _ratio(F.col("amount"), total).alias("share"))


def top_customers_per_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the largest purchase amount in each branch."""
    per_customer = (
        typed_gold(spark, tables_dir)
        .groupBy("filial", "cliente")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("sales"))
        .where(F.col("amount").isNotNull())
    )
    top = top_k_per_group(per_customer, ["filial"], [F.col("amount").desc(), F.col("cliente").asc()], 10)
    return top.select("filial", F.col("pos").cast("int"), "cliente", "amount", "sales")


def _monthly_seller_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dated(spark, tables_dir).groupBy("filial", _month().alias("month"), "vendedor").agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast(SUM_TYPE)).alias("amount")
    )


def seller_ranking_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank sellers within each branch and month by sales amount (ties share a rank)."""
    per_seller = _monthly_seller_amounts(spark, tables_dir)
    rank = F.rank().over(Window.partitionBy("filial", "month").orderBy(F.col("amount").desc()))
    return per_seller.select("filial", "month", "vendedor", "amount", rank.cast("int").alias("rank"))


def seller_share_of_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller's share of the branch's monthly sales amount."""
    per_seller = _monthly_seller_amounts(spark, tables_dir)
    total = F.sum("amount").over(Window.partitionBy("filial", "month"))
    return per_seller.select("filial", "month", "vendedor", "amount", _ratio(F.col("amount"), total).alias("share"))


def duplicate_sale_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale numbers occurring more than once in a branch's day of Gold."""
    from storeledger.sources.tables import SELLER_COLUMNS

    gold = typed_gold(spark, tables_dir)
    variants = gold.groupBy("sale_day", *SELLER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy("filial", "sale_day", "numero_venda")
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") >= 2)
        .select("filial", "sale_day", "numero_venda", F.col("copies").cast("bigint"), F.col("variants").cast("bigint"))
    )


def customer_purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and customer: first and last purchase day, sales, buying days and amount."""
    return typed_gold(spark, tables_dir).groupBy("filial", "cliente").agg(
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
        F.count(F.lit(1)).alias("sales"),
        F.count_distinct("sale_date").alias("days"),
        F.sum("amount").alias("amount"),
    )


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of a branch's customers bought on more than one day."""
    per_customer = typed_gold(spark, tables_dir).groupBy("filial", "cliente").agg(
        F.count_distinct("sale_date").alias("_days")
    )
    per_branch = per_customer.groupBy("filial").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_days") >= 2, 1)).alias("repeat_customers"),
    )
    return per_branch.select(
        "filial", "customers", "repeat_customers",
        _ratio(F.col("repeat_customers"), F.col("customers")).alias("repeat_share"),
    )


def sale_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch and day: the range of sale numbers and how many in it are missing.

    A number too long for the result's columns is an error, not a gap.
    """
    from storeledger.functions.values import digits

    numbered = typed_gold(spark, tables_dir).select(
        "filial", "sale_day", digits(F.col("numero_venda")).cast("bigint").alias("no")
    ).where(F.col("no").isNotNull())
    per_day = numbered.groupBy("filial", "sale_day").agg(
        F.min("no").alias("first_no"), F.max("no").alias("last_no"), F.count_distinct("no").alias("present")
    )
    return per_day.withColumn("missing", F.col("last_no") - F.col("first_no") + 1 - F.col("present"))


def daily_sales_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling sales amount per branch, by calendar day."""
    per_day = _dated(spark, tables_dir).groupBy("filial", "sale_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast(SUM_TYPE)).alias("amount")
    )
    last7 = Window.partitionBy("filial").orderBy(F.unix_date("sale_date")).rangeBetween(-6, 0)
    return per_day.select("filial", "sale_date", "amount", F.sum("amount").over(last7).cast(SUM_TYPE).alias("amount_7d"))


def branch_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of each branch's sales amount."""
    per_month = _dated(spark, tables_dir).groupBy("filial", _month().alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast(SUM_TYPE)).alias("amount")
    )
    in_order = Window.partitionBy("filial").orderBy("month")
    month_before = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    # The row before counts only if it is the calendar month before.
    previous = F.when(F.lag("month").over(in_order) == month_before, F.lag("amount").over(in_order))
    compared = per_month.withColumn("prev_amount", previous)
    growth = F.when(F.col("prev_amount").isNull() | (F.col("prev_amount") == 0), F.lit(None).cast("double")).otherwise(
        F.col("amount").cast("double") / F.col("prev_amount").cast("double") - 1
    )
    return compared.select("filial", "month", "amount", "prev_amount", growth.alias("growth"))


def sales_rollup_branch_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totals per branch and seller, per branch, and overall."""
    rolled = typed_gold(spark, tables_dir).rollup("filial", "vendedor").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "seller").when(F.col("_g") == 1, "branch").otherwise("all")
    return rolled.select(level.alias("level"), "filial", "vendedor", "sales", "amount")


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per branch and month (HyperLogLog++), with exact row counts."""
    return _dated(spark, tables_dir).groupBy("filial", _month().alias("month")).agg(
        F.approx_count_distinct("cliente", rsd=0.01).cast("double").alias("customers"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of sale amounts per branch."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    per_branch = (
        typed_gold(spark, tables_dir)
        .where(F.col("amount").isNotNull())
        .groupBy("filial")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    money = "decimal(18,2)"
    return per_branch.select(
        "filial", "n", *[F.col("_q")[i].cast(money).alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )
