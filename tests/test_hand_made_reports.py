"""Reports over deliveries and runs, on small hand-made tables with results derived by hand (all names are made up)."""

from __future__ import annotations

import collections
import os
from decimal import Decimal

import pytest

from storeledger.plans import analytics, detail, gold, reports, runs
from tests.test_loads import HISTORY, at, report, sale, workbook, write_tables

PAGES = [
    *report("r1", at(5), f"{sale(1)}\nANA  DORA\n{sale(2)}\n{sale(3, '06/03/2024')}"),
    *report("r2", at(5, 14), f"{sale(1)}\nANA  DORA\n{sale(2)}\nTotal Venda: R$ 1\nRUI\n{sale(4)}"),
    *report("r3", at(6), "ANA  DORA\nnothing sold"),
    *report("r4", at(6), f"ANA  EVA\n{sale(7)}", branch=None),
]
HEADER = ["Data", "Nº Venda", "Valor Total (R$)"]
SHEETS = [
    *workbook("w1", at(5), HEADER, ["05/03/2024", 2.0, 10.0], ["05/03/2024", "0009", 5.0], ["05/03/2024", "n/a", 5.0]),
    *workbook("w2", at(7), ["Data", "Nº Venda", "Obs"], ["07/03/2024", "8", None], branch="Norte"),
    *workbook("w3", at(8), ["%"], [1.0], branch="Norte"),
]
RUNS = [
    (1, at(9), at(5).date(), "Centro, centro ,Norte", "full"),
    (2, at(9, 11), at(6).date(), None, "full"),
    (3, at(9, 12), at(5).date(), "Centro", "detail"),
    (4, at(9, 13), at(7).date(), "Norte", "full"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    batches = [(f"b{hour}", "centro", at(5).date(), at(5, hour), "ANA", "LEO", "Pix", "05/03/2024", number, "R$ 10,00", "R$ 0,50", "R$ 0,10")
               for hour, numbers in ((10, ["1"]), (14, ["002", "3"])) for number in numbers]
    return write_tables(spark, str(tmp_path_factory.mktemp("tables")), report_pages=PAGES, sheet_rows=SHEETS, run_requests=RUNS,
                        seller_history=HISTORY, seller_batches=batches)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_load_counts_and_unknown_sellers(spark, tables):
    counts = {(r["filial"], r["load_date"].day): (r["doc_id"], r["rows"]) for r in reports.load_counts(spark, tables).collect()}
    assert counts == {("centro", 5): ("r2", 3), ("centro", 6): ("r3", 0), ("default", 6): ("r4", 1)}
    unknown = reports.unknown_seller_sales(spark, tables).select("doc_id", "filial", "unknown", "total")
    assert rows(unknown) == [("r2", "centro", 1, 3)]


def test_supervisors_of_sellers(spark, tables):
    assert rows(reports.seller_supervisor_pairs(spark, tables)) == sorted(
        [("centro", "ANA", "DORA", 3), ("centro", "RUI", None, 1), ("default", "ANA", "EVA", 1)], key=str)


def test_sales_by_seller_from_report_text(spark, tables):
    got = {(r["filial"], r["vendedor"]): (r["sales"], r["amount"]) for r in analytics.delivered_sales_by_branch_seller(spark, tables).collect()}
    ten = Decimal("10.00")
    # Day 5 comes from r2, day 6 still from r1, day 1 from the history.
    assert got == {("centro", "Desconhecido"): (1, ten), ("centro", "ANA"): (2, 2 * ten), ("centro", "RUI"): (1, ten),
                   ("centro", "S"): (1, Decimal("2.00")), ("default", "ANA"): (1, ten)}


def test_runs_and_what_they_load(spark, tables):
    coverage = runs.branch_coverage(spark, tables).select("run_id", "filial", "has_seller_report", "has_detail_report", "missing")
    assert rows(coverage) == [(1, "centro", True, True, False), (1, "norte", False, False, True), (2, "default", True, False, True),
                              (3, "centro", True, True, False), (4, "norte", False, True, True)]
    loads = runs.run_summary(spark, tables).select("run_id", "filial", "seller_rows", "detail_rows")
    assert rows(loads) == [(1, "centro", 3, 3), (1, "norte", 0, 0), (2, "default", 1, 0), (3, "centro", 0, 3), (4, "norte", 0, 1)]
    refreshed = runs.refresh_all_branches(spark, tables).select("dataset", "filial", "sale_day", "rows")
    assert rows(refreshed) == sorted(
        [("venda_vendedores", "centro", "2024-03-01", 1), ("venda_vendedores", "centro", "2024-03-05", 3), ("venda_vendedores", "default", "2024-03-05", 1),
         ("venda_detalhado", "centro", "2024-03-05", 3), ("venda_detalhado", "norte", "2024-03-07", 1)], key=str)


def test_detail_schema_amounts_and_matching(spark, tables):
    assert rows(detail.detail_union_schema(spark, tables)) == [
        ("data", "string", 2), ("filial", "string", 2), ("n_venda", "string", 2), ("obs", "string", 1), ("valor_total_r", "double", 1)]
    assert rows(detail.detail_daily_amounts(spark, tables)) == [("centro", "2024-03-05", 3, 20.0, None), ("norte", "2024-03-07", 1, None, None)]
    matched = detail.cross_flow_reconciliation(spark, tables).select(
        "filial", "sale_day", "seller_numbers", "detail_numbers", "matched", "only_seller", "only_detail")
    # Leading zeros do not matter, and numbers that are none take no part.
    assert rows(matched) == [("centro", "2024-03-01", 1, 0, 0, 1, 0), ("centro", "2024-03-05", 2, 2, 1, 1, 1), ("norte", "2024-03-07", 0, 1, 0, 0, 1)]


def test_estimates_are_close_to_exact_figures(spark, data_root):
    tables = os.path.join(data_root, "odd")
    customers, amounts, sales = collections.defaultdict(set), collections.defaultdict(list), collections.Counter()
    for r in gold.typed_seller_sales(spark, tables).collect():
        if r["sale_date"]:
            customers[r["filial"], r["sale_day"][:7]].add(r["cliente"])
            sales[r["filial"], r["sale_day"][:7]] += 1
        if r["amount"] is not None:
            amounts[r["filial"]].append(r["amount"])
    estimated = {(r["filial"], r["month"]): r for r in analytics.approx_distinct_customers(spark, tables).collect()}
    assert {key: r["exact_rows"] for key, r in estimated.items()} == sales
    assert all(abs(r["customers"] - len(customers[key])) <= max(1, 0.05 * len(customers[key])) for key, r in estimated.items())
    for r in analytics.approx_amount_quantiles(spark, tables).collect():
        ordered = sorted(amounts[r["filial"]])
        assert r["n"] == len(ordered)
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below, upto = sum(a < value for a in ordered), sum(a <= value for a in ordered)
            assert below <= share * len(ordered) + 1 and upto >= share * len(ordered) - 1
