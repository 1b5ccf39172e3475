"""Streaming seller refresh: report deliveries in, Gold seller rows and daily totals out.

Deliveries (decoded report pages) stream into a landing folder.  Every
micro-batch runs the batch extraction on the deliveries it brings pages of,
with all their pages landed so far, and replaces, in Gold, the business days those deliveries
carry.  There is no watermark: a late delivery still replaces its days.

Ordering and exactly-once
-------------------------
Every Gold row records the delivery it came from (``src_ts, src_id`` = arrival
time and document id; null for rows of the initial history).  A micro-batch adds
the days of its deliveries to the partitions of their months, and a day counts as
its newest delivery reported it, so:

* the result does not depend on how deliveries are cut into micro-batches or
  on the order the files are picked up: each day ends with its latest delivery;
* a retried micro-batch (after a crash or a restart from the checkpoint)
  writes the same days again, and its rows count instead of the earlier ones.

Daily totals per (filial, sale_day) are computed from the new rows of the
touched days and replace earlier totals the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, DecimalType, LongType, StringType, StructField, StructType

from storeledger.functions.values import br_date, parse_money
from storeledger.operators import deliveries as D
from storeledger.operators import merge as M
from storeledger.operators import reports as R
from storeledger.plans.reports import extract_sales
from storeledger.sources.lake import ScratchTables
from storeledger.sources.tables import SCHEMAS, SELLER_COLUMNS
from storeledger.streaming.landing import whole_deliveries
from storeledger.streaming.versioned import index_schema, read_days, replace_newer_days, seed_days, store_schema

GOLD_STORE_SCHEMA = store_schema([StructField(c, StringType()) for c in SELLER_COLUMNS if c != "filial"])


@dataclass(frozen=True)
class RefreshPaths:
    """Where the refresh keeps its state: Gold rows, daily totals, stream checkpoint."""

    gold: str
    totals: str
    checkpoint: str


# Size of the customer sketches, as a power of two: estimates are off by 0.8 % in the standard deviation.
SKETCH_SIZE = 14


def daily_totals(rows: DataFrame) -> DataFrame:
    """Daily sales per branch and business day from Gold seller rows.

    ``customer_sketch`` summarises the day's customers, and ``dated_sales`` its
    sales, as far as their business date is valid: sketches of several days
    join into the distinct customers of a month or a year.

    A branch's day is gathered first and summed per customer, so one sketch is
    made for each day and each customer enters it once.
    """
    money = {"amount": "valor_total", "seller_commission": "comissao_vendedor", "supervisor_commission": "comissao_supervisor"}
    # Typed before they are gathered: the sums read an amount several times, and would parse its text each time.
    typed = rows.select(
        "filial", "sale_day", "cliente",
        br_date(F.col("data_venda")).isNotNull().alias("is_dated"),
        *[parse_money(F.col(text)).alias(name) for name, text in money.items()],
    )
    per_customer = typed.repartition("filial", "sale_day").groupBy("filial", "sale_day", "cliente").agg(
        F.count(F.lit(1)).alias("sales"),
        *[F.sum(name).alias(name) for name in money],
        F.count_if("is_dated").alias("dated_sales"),
    )
    # A prefix, as the sketch passes over empty text.
    dated_customer = F.when(F.col("dated_sales") > 0, F.concat(F.lit("="), F.col("cliente")))
    return per_customer.groupBy("filial", "sale_day").agg(
        F.sum("sales").alias("sales"),
        *[F.sum(name).cast(FIGURES[name].dataType).alias(name) for name in money],
        F.count("cliente").alias("customers"),
        F.sum("dated_sales").alias("dated_sales"),
        F.hll_sketch_agg(dated_customer, SKETCH_SIZE).alias("customer_sketch"),
    )


FIGURES = StructType(
    [
        StructField("sales", LongType()),
        StructField("amount", DecimalType(28, 2)),
        StructField("seller_commission", DecimalType(28, 2)),
        StructField("supervisor_commission", DecimalType(28, 2)),
        StructField("customers", LongType()),
        StructField("dated_sales", LongType()),
        StructField("customer_sketch", BinaryType()),
    ]
)
TOTALS_SCHEMA = index_schema(FIGURES)


def seed(spark: SparkSession, history: DataFrame, paths: RefreshPaths) -> None:
    """Write the initial history into Gold and its daily totals, once."""
    rows = M.with_sale_day(history).select(
        *[c for c in SELLER_COLUMNS if c != "filial"],
        F.lit(None).cast("timestamp_ntz").alias("src_ts"),
        F.lit(None).cast("string").alias("src_id"),
        "filial",
        "sale_day",
    )
    seed_days(spark, rows, paths.gold, paths.totals, GOLD_STORE_SCHEMA, daily_totals, TOTALS_SCHEMA)


def apply_deliveries(spark: SparkSession, pages: DataFrame, paths: RefreshPaths,
                     layout: R.ReportLayout = R.AURORA_LAYOUT) -> None:
    """Replace, in Gold, the business days carried by a set of deliveries.

    ``pages`` are decoded report pages of whole deliveries.  Idempotent: the
    same deliveries applied again leave Gold and the totals unchanged.
    """
    with ScratchTables(spark, "deliveries") as scratch:
        docs = D.documents(pages)
        sales, _ = extract_sales(pages, layout, docs=docs, keep=("arrival_ts",))
        batch = scratch.materialize(M.with_sale_day(sales))
        fresh = M.latest_batch_rows(batch, ts_col="arrival_ts", id_col="doc_id").select(
            *[c for c in SELLER_COLUMNS if c != "filial"],
            F.col("arrival_ts").alias("src_ts"),
            F.col("doc_id").alias("src_id"),
            "filial",
            "sale_day",
        )
        replace_newer_days(spark, fresh, paths.gold, paths.totals, GOLD_STORE_SCHEMA, daily_totals, TOTALS_SCHEMA)


def start_seller_refresh(spark: SparkSession, landing_dir: str, history: DataFrame, paths: RefreshPaths,
                         files_per_trigger: int | None = None, available_now: bool = True,
                         layout: R.ReportLayout = R.AURORA_LAYOUT, on_batch=None) -> StreamingQuery:
    """Start the streaming refresh over a landing folder of delivery files.

    ``files_per_trigger`` bounds each micro-batch; ``available_now`` processes
    what is there and stops (a scheduled run), otherwise the query keeps
    running.  Progress is checkpointed in ``paths.checkpoint``; restarting
    with the same paths resumes where it stopped.
    """
    seed(spark, history, paths)
    reader = spark.readStream.schema(SCHEMAS["report_pages"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing_dir)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_deliveries(batch.sparkSession, whole_deliveries(batch, landing_dir), paths, layout)
        if on_batch is not None:
            on_batch(epoch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Gold seller rows in the nine-column layout plus ``sale_day``."""
    return read_days(spark, gold_dir, GOLD_STORE_SCHEMA).select(*M.GOLD_COLUMNS)


def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Daily totals per (filial, sale_day) kept by the refresh."""
    return read_days(spark, totals_dir, TOTALS_SCHEMA).select(
        "filial", "sale_day", "sales", "amount", "seller_commission", "supervisor_commission", "customers"
    )


def read_customer_reach(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Estimated distinct customers and exact sales per branch and period (each month and each year).

    Reads the small per-day summaries only.  A replaced day has a new summary, so
    its earlier customers count no more unless they bought on another day.
    """
    days = read_days(spark, totals_dir, TOTALS_SCHEMA).where("dated_sales > 0")
    periods = F.explode(F.array(F.substring("sale_day", 1, 7), F.substring("sale_day", 1, 4))).alias("period")
    return days.select("filial", periods, "dated_sales", "customer_sketch").groupBy("filial", "period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).cast("double").alias("customers"),
        F.sum("dated_sales").alias("sales"),
    )
