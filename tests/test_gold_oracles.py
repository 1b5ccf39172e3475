"""Seller Gold queries and sales reports agree with independent DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from storeledger.plans import analytics, analytics_sql, gold, gold_sql
from tests.compare import assert_same_rows, duck

CASES = [
    (gold.sellers_to_gold, gold_sql.SELLERS_TO_GOLD_SQL),
    (gold.replay_merges_in_order, gold_sql.SELLERS_TO_GOLD_SQL),
    (gold.gold_as_of, gold_sql.GOLD_AS_OF_SQL),
    (gold.gold_sync_changes, gold_sql.GOLD_SYNC_CHANGES_SQL),
    (gold.latest_batch_wins, gold_sql.LATEST_BATCH_WINS_SQL),
    (gold.drop_reloaded_dates, gold_sql.DROP_RELOADED_DATES_SQL),
    (gold.batch_sale_days, gold_sql.BATCH_SALE_DAYS_SQL),
    (gold.canonical_sale_day, gold_sql.CANONICAL_SALE_DAY_SQL),
    (gold.typed_seller_sales, gold_sql.TYPED_SELLER_SALES_SQL),
    (gold.invalid_sale_values, gold_sql.INVALID_SALE_VALUES_SQL),
    (gold.sales_on_run_date, gold_sql.SALES_ON_RUN_DATE_SQL),
    (gold.merge_counts, gold_sql.MERGE_COUNTS_SQL),
    (gold.intraday_snapshot_changes, gold_sql.INTRADAY_SNAPSHOT_CHANGES_SQL),
    (gold.vanished_sales, gold_sql.VANISHED_SALES_SQL),
    (gold.gold_preview, gold_sql.GOLD_PREVIEW_SQL),
    (analytics.sales_by_branch_seller, analytics_sql.SALES_BY_BRANCH_SELLER_SQL),
    (analytics.daily_branch_sales, analytics_sql.DAILY_BRANCH_SALES_SQL),
    (analytics.seller_commission_statement, analytics_sql.SELLER_COMMISSION_STATEMENT_SQL),
    (analytics.sale_type_mix, analytics_sql.SALE_TYPE_MIX_SQL),
    (analytics.top_customers_per_branch, analytics_sql.TOP_CUSTOMERS_PER_BRANCH_SQL),
    (analytics.seller_ranking_monthly, analytics_sql.SELLER_RANKING_MONTHLY_SQL),
    (analytics.seller_share_of_branch, analytics_sql.SELLER_SHARE_OF_BRANCH_SQL),
    (analytics.duplicate_sale_numbers, analytics_sql.DUPLICATE_SALE_NUMBERS_SQL),
    (analytics.customer_purchase_history, analytics_sql.CUSTOMER_PURCHASE_HISTORY_SQL),
    (analytics.repeat_customers, analytics_sql.REPEAT_CUSTOMERS_SQL),
    (analytics.sale_number_gaps, analytics_sql.SALE_NUMBER_GAPS_SQL),
    (analytics.daily_sales_rolling_7d, analytics_sql.DAILY_SALES_ROLLING_7D_SQL),
    (analytics.branch_monthly_growth, analytics_sql.BRANCH_MONTHLY_GROWTH_SQL),
    (analytics.sales_rollup_branch_seller, analytics_sql.SALES_ROLLUP_BRANCH_SELLER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(query(spark, tables), duck(tables), sql)
