"""Streaming refreshes end with the same tables as their batch forms."""

from __future__ import annotations

import collections
import datetime as dt
import os
import time

import pytest

from storeledger.plans import detail, gold, landing
from storeledger.sources.tables import SCHEMAS, read_table
from storeledger.streaming import detail_refresh, replay, seller_refresh
from storeledger.streaming.landing import whole_deliveries
from tests.compare import rows_of_spark


def rows(df):
    return sorted(rows_of_spark(df), key=str)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def replayed(spark, tables):
    return replay.replay_reports(spark, tables)


def test_streamed_gold_and_totals_equal_batch(spark, tables, replayed):
    batch = gold.delivered_gold(spark, tables)
    assert rows(seller_refresh.read_gold(spark, replayed.gold)) == rows(batch)
    totals = seller_refresh.read_totals(spark, replayed.totals)
    assert rows(totals) == rows(seller_refresh.daily_totals(batch).select(totals.columns))


def test_daily_totals_make_one_sketch_a_day(spark):
    sales = spark.createDataFrame([], seller_refresh.GOLD_STORE_SCHEMA)
    # Rows are gathered by day before any is added up, so no sketches of parts of a day are merged.
    plan = seller_refresh.daily_totals(sales)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hll_sketch_agg" in plan


def test_workbook_rows_are_extracted_once(spark, tables, scratch_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(detail_refresh, "replace_newer_days", lambda _, fresh, *__: plans.append(fresh._jdf.queryExecution().toString()))
    detail_refresh.apply_workbooks(spark, read_table(spark, tables, "sheet_rows"), detail_refresh.DetailPaths(*[f"{scratch_dir}/{i}" for i in range(3)]))
    assert "map_from_entries" not in plans[0]


def test_a_stopped_stream_ends_the_same(spark, tables):
    assert rows(replay.restart_after_stop(spark, tables)) == rows(gold.delivered_gold(spark, tables))


def test_a_busy_stream_stops_before_it_is_done(spark, scratch_dir, monkeypatch):
    days = [dt.datetime(2024, 3, day) for day in (1, 2, 3, 4)]
    pages = spark.createDataFrame([(f"r{t.day}", "Centro", t.date(), t, 1, "x") for t in days], SCHEMAS["report_pages"])
    replay.land(pages, f"{scratch_dir}/landing")
    paths = seller_refresh.RefreshPaths(*[f"{scratch_dir}/{name}" for name in ("gold", "totals", "checkpoint")])
    monkeypatch.setattr(replay, "FILES_PER_TRIGGER", 10)  # one file per micro-batch
    # Longer than the trigger's interval, so that the stream never waits between micro-batches.
    monkeypatch.setattr(seller_refresh, "apply_deliveries", lambda *_: time.sleep(11))
    replay._stop_after_batch(spark, f"{scratch_dir}/landing", spark.createDataFrame([], SCHEMAS["seller_history"]), paths)
    # The micro-batch that runs when the stream is stopped may still end.
    assert {name for name in os.listdir(f"{paths.checkpoint}/commits") if name.isdigit()} <= {"0", "1"}


def test_customers_of_a_period_are_estimated_from_its_days(spark, tables, replayed):
    customers, sales = collections.defaultdict(set), collections.Counter()
    for r in gold.typed(gold.delivered_gold(spark, tables)).where("sale_date IS NOT NULL").collect():
        for period in (r["sale_day"][:7], r["sale_day"][:4]):
            customers[r["filial"], period].add(r["cliente"])
            sales[r["filial"], period] += 1
    got = {(r["filial"], r["period"]): r for r in seller_refresh.read_customer_reach(spark, replayed.totals).collect()}
    assert {key: r["sales"] for key, r in got.items()} == sales
    assert all(abs(r["customers"] - len(customers[key])) <= 0.05 * len(customers[key]) for key, r in got.items())


def test_a_replaced_day_forgets_its_customers(spark, scratch_dir):
    paths = seller_refresh.RefreshPaths(gold=f"{scratch_dir}/gold", totals=f"{scratch_dir}/totals", checkpoint="")

    def deliver(doc_id, hour, *customers):
        lines = [f"{name}  Pix  {day}/03/2024  1  R$ 1,00  R$ 0,10  R$ 0,01" for name, day in customers]
        when = dt.datetime(2024, 3, 5, hour)
        pages = [(doc_id, "Centro", when.date(), when, 1, "\n".join(["VENDEDORA", *lines]))]
        seller_refresh.apply_deliveries(spark, spark.createDataFrame(pages, SCHEMAS["report_pages"]), paths)
        return {r["period"]: (r["customers"], r["sales"]) for r in seller_refresh.read_customer_reach(spark, paths.totals).collect()}

    first = [(f"FREGUES {i}", "05") for i in range(300)]  # made-up customers
    reach = deliver("r1", 10, *first, ("FREGUES 0", "06"))
    assert reach["2024"] == reach["2024-03"] and abs(reach["2024"][0] - 300) <= 6 and reach["2024"][1] == 301
    assert deliver("r2", 14, ("OUTRO", "05")) == {"2024": (2.0, 2), "2024-03": (2.0, 2)}


def test_a_late_report_reads_its_own_day_only(spark, scratch_dir):
    days = [dt.datetime(2024, 3, day) for day in range(1, 11)]
    pages = spark.createDataFrame([(f"r{t.day}", "Centro", t.date(), t, 1, "x") for t in days], SCHEMAS["report_pages"])
    replay.land(pages, f"{scratch_dir}/landing")
    for folder, _, names in os.walk(f"{scratch_dir}/landing"):
        for name in names:
            if "load_date=" in folder and not folder.endswith(("-01", "-10")):
                with open(f"{folder}/{name}", "w") as f:
                    f.write("made unreadable for the test: reading this file would fail")
    late = pages.where("doc_id IN ('r1', 'r10')")
    found = whole_deliveries(late, f"{scratch_dir}/landing")
    assert rows(found) == rows(late.select(found.columns))


def test_a_landed_day_is_one_file_however_many_days_there_are(spark, scratch_dir):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=n) for n in range(60)]
    pages = [(f"r{t:%m%d}-{i}", "Centro", t.date(), t, 1, f"{t} {i}") for i in range(40) for t in days]
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4KB")  # more than a day, less than eight
    try:
        replay.land(spark.createDataFrame(pages, SCHEMAS["report_pages"]).repartition(8), f"{scratch_dir}/landing")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = [name for _, _, names in os.walk(f"{scratch_dir}/landing") for name in names if name.endswith(".parquet")]
    assert len(files) == len(days)


def test_streamed_captures_and_workbooks_equal_batch(spark, tables):
    assert rows(replay.stream_land_captures(spark, tables)) == rows(landing.land_seller_reports(spark, tables))
    streamed = replay.detail_incremental_refresh(spark, tables).groupBy("filial", "sale_day", "doc_id").count()
    assert rows(streamed) == rows(detail.detail_gold_day_sources(spark, tables))
