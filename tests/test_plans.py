"""Plan shape of the queries: everything runs in the JVM and no window runs in a single task."""

from __future__ import annotations

import os

import pytest

from storeledger.plans import analytics, detail, gold, landing, reports, runs

QUERIES = [
    reports.report_lines, reports.sale_line_fields, reports.classify_report_lines, reports.seller_sections,
    reports.dropped_sale_lines, reports.report_total_reconciliation, reports.seller_supervisor_pairs,
    reports.preview_report_lines, reports.report_page_inventory, reports.latest_arrival_per_day,
    reports.sellers_to_silver, reports.load_counts, reports.unknown_seller_sales, reports.backfill_sellers,
    reports.delivery_calendar, reports.late_arrivals, runs.refresh_all_branches, detail.detail_to_gold,
    gold.sellers_to_gold, gold.replay_merges_in_order, gold.latest_batch_wins, gold.merge_counts, gold.gold_as_of,
    gold.typed_seller_sales, gold.invalid_sale_values, gold.gold_preview, gold.intraday_snapshot_changes,
    gold.vanished_sales, gold.delivered_gold,
    analytics.sales_by_branch_seller, analytics.daily_branch_sales, analytics.top_customers_per_branch,
    analytics.seller_ranking_monthly, analytics.seller_share_of_branch, analytics.daily_sales_rolling_7d,
    analytics.branch_monthly_growth, analytics.sales_rollup_branch_seller, analytics.approx_distinct_customers,
    analytics.approx_amount_quantiles, analytics.delivered_sales_by_branch_seller,
    detail.infer_sheet_schema, detail.header_collisions, detail.detail_cells_long, detail.detail_gold_day_sources,
    detail.cross_flow_reconciliation,
    landing.classify_payloads, landing.land_seller_reports, landing.land_detail_workbooks,
    runs.resolve_run_profiles, runs.branch_coverage, runs.run_summary,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def single_task_exchanges(plan: str) -> list[str]:
    """Exchanges that gather all rows into one partition, other than after a partial aggregate.

    An unpartitioned window or a global sort needs such an exchange; a global
    aggregate only moves one pre-aggregated row per task through it.
    """
    lines = plan.splitlines()
    return [
        line.strip() for k, line in enumerate(lines)
        if "Exchange SinglePartition" in line and not (k + 1 < len(lines) and "partial_" in lines[k + 1])
    ]


def test_check_sees_single_task_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert single_task_exchanges(df._jdf.queryExecution().executedPlan().toString())
    df = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not single_task_exchanges(df._jdf.queryExecution().executedPlan().toString())
    assert not single_task_exchanges(spark.range(10).agg(F.sum("id"))._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, data_root, query):
    df = query(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan], plan
    # No window or sort over all rows in one task.
    assert not single_task_exchanges(plan), plan


@pytest.mark.parametrize("query", [reports.classify_report_lines, reports.sellers_to_silver, reports.load_counts])
def test_report_lines_are_split_once(spark, data_root, query):
    plan = query(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate posexplode") == 1, plan


def test_classification_moves_pages_once_and_joins_nothing(spark, data_root):
    df = reports.classify_report_lines(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Join" not in plan, plan
