"""Delivery, capture and bookkeeping queries agree with independent DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from storeledger.plans import detail, detail_sql, landing, landing_sql, reports
from tests.compare import assert_same_rows, duck

CASES = [
    (reports.report_page_inventory, landing_sql.REPORT_PAGE_INVENTORY_SQL),
    (reports.latest_arrival_per_day, landing_sql.LATEST_ARRIVAL_PER_DAY_SQL),
    (reports.distinct_report_pages, landing_sql.DISTINCT_REPORT_PAGES_SQL),
    (reports.late_arrivals, landing_sql.LATE_ARRIVALS_SQL),
    (reports.delivery_calendar, landing_sql.DELIVERY_CALENDAR_SQL),
    (landing.branch_slugs, landing_sql.BRANCH_SLUGS_SQL),
    (landing.bronze_object_keys, landing_sql.BRONZE_OBJECT_KEYS_SQL),
    (landing.classify_payloads, landing_sql.CLASSIFY_PAYLOADS_SQL),
    (landing.first_pdf_per_capture, landing_sql.FIRST_PDF_PER_CAPTURE_SQL),
    (landing.land_seller_reports, landing_sql.LAND_SELLER_REPORTS_SQL),
    (landing.land_detail_workbooks, landing_sql.LAND_DETAIL_WORKBOOKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(query(spark, tables), duck(tables), sql)


DETAIL_CASES = [
    (detail.normalize_headers, detail_sql.NORMALIZE_HEADERS_SQL),
    (detail.header_collisions, detail_sql.HEADER_COLLISIONS_SQL),
    (detail.missing_date_column, detail_sql.MISSING_DATE_COLUMN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", DETAIL_CASES, ids=[q.__name__ for q, _ in DETAIL_CASES])
def test_detail_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    assert_same_rows(query(spark, tables), duck(tables), sql)
