"""Replaying an archive of deliveries through the streaming refreshes.

A new store is filled from past deliveries the same way as it is kept current
afterwards: the deliveries land in a folder, wave by wave in order of arrival, and the
stream picks them up.  The landing folder is partitioned by the day that a
delivery was fetched for, so a late one is found without reading other days.

The query functions take ``(spark, tables_dir)``, replay the landing tables of
that folder into a store of their own under the shared checkpoint folder, and
return what the store then holds.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources import lake
from storeledger.sources.tables import read_table
from storeledger.streaming import capture_landing, detail_refresh, seller_refresh

# Files that a micro-batch picks up: one load day is one file unless it is large.
FILES_PER_TRIGGER = 200
# Shares that landed rows are dealt into by day: more than an archive has days, so a share holds hardly more than one.
LANDING_SHARES = 2000


def arrival_waves(df: DataFrame, ts: str) -> list[DataFrame]:
    """The rows that arrived up to the median arrival time, and the later ones."""
    arrival = F.unix_micros(F.to_timestamp(ts))
    cut = df.agg(F.percentile_approx(arrival, 0.5)).first()[0]
    return [df] if cut is None else [df.where(arrival <= cut), df.where(arrival > cut)]


def land(df: DataFrame, landing: str, day: str = "load_date") -> None:
    """Append rows to a landing folder partitioned by day, one file for each day unless it is large.

    Large shares are split and small ones merged.  Splitting a share of many days would give
    each of them several files, and every micro-batch that picks up one reads the whole day.
    """
    df.hint("rebalance", LANDING_SHARES, F.col(day)).write.mode("append").partitionBy(day).parquet(landing)


def replay_reports(spark: SparkSession, tables_dir: str, interrupt: bool = False) -> seller_refresh.RefreshPaths:
    """Stream all seller reports into a new Gold store, in two waves.

    ``interrupt`` stops the stream in the middle of its first micro-batch, and
    again after a completed one, before it may run to the end.
    """
    work = lake.work_path(spark, "seller-refresh")
    landing = f"{work}/landing"
    paths = seller_refresh.RefreshPaths(gold=f"{work}/gold", totals=f"{work}/totals", checkpoint=f"{work}/checkpoint")
    history = read_table(spark, tables_dir, "seller_history")
    for wave in arrival_waves(read_table(spark, tables_dir, "report_pages"), "arrival_ts"):
        land(wave, landing)
        if interrupt:
            _stop_during_batch(spark, landing, history, paths)
            _stop_after_batch(spark, landing, history, paths)
            interrupt = False
    seller_refresh.start_seller_refresh(spark, landing, history, paths, files_per_trigger=FILES_PER_TRIGGER).awaitTermination()
    return paths


def _stop_during_batch(spark, landing, history, paths) -> None:
    """Run the refresh and stop it while its first micro-batch is running, after Gold was written."""
    in_batch = threading.Event()

    def hold(epoch_id: int) -> None:
        in_batch.set()
        time.sleep(3)

    query = seller_refresh.start_seller_refresh(
        spark, landing, history, paths, files_per_trigger=FILES_PER_TRIGGER // 10, available_now=False, on_batch=hold
    )
    in_batch.wait(600)
    query.stop()


def _stop_after_batch(spark, landing, history, paths) -> None:
    """Run the refresh from its checkpoint and stop it after one completed micro-batch."""
    query = seller_refresh.start_seller_refresh(
        spark, landing, history, paths, files_per_trigger=FILES_PER_TRIGGER // 10, available_now=False
    )
    # The next micro-batch may begin at once; stopping it as well is one more interruption.  A stream that
    # waits has ended its first trigger, whether it found files or not.
    while query.isActive and not query.recentProgress and not query.status["message"].startswith("Waiting"):
        time.sleep(0.2)
    query.stop()


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold seller rows after all reports streamed in."""
    return seller_refresh.read_gold(spark, replay_reports(spark, tables_dir).gold)


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same Gold from a stream that was stopped in the middle of a micro-batch and after one."""
    return seller_refresh.read_gold(spark, replay_reports(spark, tables_dir, interrupt=True).gold)


def stream_daily_branch_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per branch and business day as the stream keeps them."""
    return seller_refresh.read_totals(spark, replay_reports(spark, tables_dir).totals)


def stream_customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per branch, month and year as the stream keeps them."""
    return seller_refresh.read_customer_reach(spark, replay_reports(spark, tables_dir).totals)


def stream_land_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller reports landed from streamed responses; a session's responses may come in both waves."""
    work = lake.work_path(spark, "capture-landing")
    captures = read_table(spark, tables_dir, "captures")
    for wave in arrival_waves(captures, "captured_at"):
        wave.write.mode("append").parquet(f"{work}/landing")
        capture_landing.start_capture_landing(spark, f"{work}/landing", f"{work}/bronze", f"{work}/checkpoint").awaitTermination()
    return capture_landing.landed_reports(spark, f"{work}/bronze")


def detail_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold detail rows after all workbooks streamed in."""
    work = lake.work_path(spark, "detail-refresh")
    paths = detail_refresh.DetailPaths(gold=f"{work}/gold", days=f"{work}/days", checkpoint=f"{work}/checkpoint")
    for wave in arrival_waves(read_table(spark, tables_dir, "sheet_rows"), "arrival_ts"):
        land(wave, f"{work}/landing")
        detail_refresh.start_detail_refresh(spark, f"{work}/landing", paths, files_per_trigger=FILES_PER_TRIGGER).awaitTermination()
    return detail_refresh.read_gold(spark, paths.gold)
