"""Load logs, statements and repairs over small hand-made tables, and against plain replays of the given ones."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest

from storeledger.plans import detail, gold, jobs, reports
from storeledger.sources.tables import SCHEMAS, SELLER_COLUMNS
from storeledger.streaming import detail_refresh

MONEY = "R$ 10,00  R$ 0,50  R$ 0,10"


def at(day, hour=10, month=3):
    return dt.datetime(2024, month, day, hour)


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def report(doc_id, when, *pages, branch="Centro"):
    return [(doc_id, branch, when.date(), when, i, text) for i, text in enumerate(pages, 1)]


def workbook(doc_id, when, header, *rows, branch="Centro"):
    """Cells are given as text or numbers."""
    def cell(value):
        return (None, value, None) if isinstance(value, float) else (value, None, None)

    return [(doc_id, branch, when.date(), when, i, [cell(v) for v in row]) for i, row in enumerate([header, *rows])]


def sale(number, day="05/03/2024", customer="LEO"):
    return f"{customer}  Pix  {day}  {number}  {MONEY}"


# Invented sellers, supervisors and customers.
HISTORY = [("S", "C1", "Pix", "05/03/2024", "1", "R$ 1,00", "R$ 0,10", "R$ 0,01", "centro"),
           ("S", "C2", "Pix", "01/03/2024", "2", "R$ 2,00", "R$ 0,20", "R$ 0,02", "centro")]


def test_supervisor_follows_the_seller_over_pages_and_totals(spark, scratch_dir):
    first = report("r1", at(5), f"{sale(1)}\nVendedor  Supervisor\nANA  DORA\n{sale(2)}", f"{sale(3)}\nTotal Venda:  R$ 1\nCNPJ\n{sale(4)}\nRUI\n{sale(5)}")
    again = report("r2", at(6), f"ANA  DORA  X\n{sale(2)}\n{sale(2)}\nTotal Venda: R$ 1\nEVA  DORA\n{sale(6)}\nTotal Venda: R$ 1\nBIA  dora\n{sale(7, '06/03/2024')}",
                   branch="Norte")
    replaced = report("r0", at(4), f"OLD  BOSS\n{sale(9)}\n{sale(10, '01/02/2024')}\n{sale(11, '31/02/2024')}")
    tables = write_tables(spark, scratch_dir, report_pages=first + again + replaced)
    got = {(r["filial"], r["supervisor"], r["month"]): (r["sellers"], r["sales"], r["amount"], r["supervisor_commission"])
           for r in gold.supervisor_commission_statement(spark, tables).collect()}

    def row(sellers, sales):
        return sellers, sales, Decimal(10 * sales), Decimal(sales) / 10

    # Before any seller line, and on a seller line without second column, nobody supervises.
    assert got == {("centro", None, "2024-03"): row(2, 2), ("centro", "DORA", "2024-03"): row(1, 3), ("centro", "BOSS", "2024-02"): row(1, 1),
                   ("norte", "DORA", "2024-03"): row(2, 3), ("norte", "dora", "2024-03"): row(1, 1)}


def test_seller_load_log(spark, scratch_dir):
    pages = [*report("r1", at(5), f"ANA\n{sale(1)}\n{sale(1)}\n{sale(3, '06/03/2024')}"), *report("r2", at(5, 14), "ANA\nnothing sold"),
             *report("r3", at(7), f"ANA\n{sale(1)}"), *report("r4", at(6), "", branch=None)]
    tables = write_tables(spark, scratch_dir, report_pages=pages + pages[:1], seller_history=HISTORY)
    got = {r["doc_id"]: (r["filial"], r["extracted"], r["removed"], r["days"], r["total"]) for r in gold.seller_load_log(spark, tables).collect()}
    assert got == {"r1": ("centro", 3, 1, ["2024-03-05", "2024-03-06"], 4), "r2": ("centro", 0, 0, [], 4),
                   "r3": ("centro", 1, 2, ["2024-03-05"], 3), "r4": ("default", 0, 0, [], 0)}


def test_seller_load_log_adds_up_on_given_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    history = collections.Counter(r["filial"] for r in gold.history(spark, tables).collect())
    final = collections.Counter(r["filial"] for r in gold.delivered_gold(spark, tables).select("filial").collect())
    totals = dict(history)
    for r in sorted(gold.seller_load_log(spark, tables).collect(), key=lambda r: (r["arrival_ts"], r["doc_id"])):
        totals[r["filial"]] = totals.get(r["filial"], 0) - r["removed"] + r["extracted"]
        assert totals[r["filial"]] == r["total"] and (r["days"] == []) == (r["extracted"] == 0)
    assert {f: n for f, n in totals.items() if n} == final


def test_detail_load_log_gives_every_status(spark, scratch_dir):
    sheets = [*workbook("w1", at(5), ["Data", "Qtd."], ["05/03/2024", 1.0], ["05/03/2024", 2.0], [None, 3.0]),
              *workbook("w2", at(6), ["Data", "data "], ["05/03/2024", 1.0]), *workbook("w3", at(7), ["Qtd."], [1.0], [2.0]),
              *workbook("w4", at(8), ["Data"], ["05/03/2024"], ["TOTAL"]), *workbook("w5", at(4), ["Data"], branch="Norte")]
    tables = write_tables(spark, scratch_dir, sheet_rows=sheets)
    got = {r["doc_id"]: (r["status"], r["rows_read"], r["removed"], r["days"], r["total"]) for r in detail.detail_load_log(spark, tables).collect()}
    assert got == {"w1": ("merged", 3, 0, ["2024-03-05", None], 3), "w2": ("bad_headers", 1, 0, [], 3), "w3": ("no_date_column", 2, 0, [], 3),
                   "w4": ("merged", 2, 2, ["2024-03-05", "TOTAL"], 3), "w5": ("merged", 0, 0, [], 0)}


def test_monthly_products_add_up_to_the_days(spark, scratch_dir, data_root):
    header = ["Data", "Descrição", "Qtd.", "Valor Total (R$)"]
    sheets = [*workbook("w1", at(5), header, ["05/03/2024", "SHORT", 1.0, 5.0], ["06/03/2024", "SHORT", 2.0, None], ["06/03/2024", "SHORT ", "x", 1.5]),
              *workbook("w2", at(6), header, ["05/03/2024", 7.0, 9.0, 9.0], ["TOTAL", "SHORT", 99.0, 99.0]), *workbook("w3", at(7), ["Data"], ["08/03/2024"])]
    tables = write_tables(spark, scratch_dir, sheet_rows=sheets)
    got = {tuple(r) for r in detail.product_sales_monthly(spark, tables).collect()}
    month = ("centro", "2024-03")
    assert got == {(*month, "SHORT", 1, 2.0, None), (*month, "SHORT ", 1, None, 1.5), (*month, "7", 1, 9.0, 9.0), (*month, None, 1, None, None)}
    odd, sums = os.path.join(data_root, "odd"), collections.Counter()
    for r in detail.product_sales_monthly(spark, odd).collect():
        sums[r["filial"], r["month"]] += r["lines"]
    days = collections.Counter()
    for r in detail.detail_daily_amounts(spark, odd).collect():
        if r["sale_day"] and r["sale_day"][:2] == "20":
            days[r["filial"], r["sale_day"][:7]] += r["rows"]
    assert sums == days


def test_sheet_columns_named_like_the_delivery_reach_gold(spark, scratch_dir):
    header = ["Data", "Doc ID", "Load Date", "Row No", "Sale Day", "Arrival TS", "Filial"]
    values = ["05/03/2024", "a", "b", "c", "d", "e", "f"]
    tables = write_tables(spark, scratch_dir, sheet_rows=workbook("w1", at(5), header, values) + workbook("w2", at(6), ["Data"], ["05/03/2024"]))
    silver = {r["_doc_id"]: r for r in detail.detail_to_silver(spark, tables).collect()}
    own = [silver["w1"][c] for c in ("data", "doc_id", "load_date", "row_no", "sale_day", "arrival_ts", "filial")]
    assert own == [*values[:-1], "centro"] and silver["w1"]["_sale_day"] == "2024-03-05"
    assert [(r["_doc_id"], r["doc_id"]) for r in detail.detail_to_gold(spark, tables).collect()] == [("w2", None)]


def test_rewriting_stored_days(spark, data_root):
    tables = os.path.join(data_root, "odd")
    columns = [*SELLER_COLUMNS, "load_date"]
    low, high = (dt.date.fromisoformat(day) for day in (reports.BACKFILL_FROM, reports.BACKFILL_TO))
    last, rows = {}, gold.batches(spark, tables).collect()
    for r in rows:
        key = r["filial"], r["load_date"]
        last[key] = max(last.get(key, (dt.datetime.min, "")), (r["loaded_at"], r["batch_id"]))
    kept = [tuple(r[c] for c in columns) for r in rows if last[r["filial"], r["load_date"]][1] == r["batch_id"] and not low <= r["load_date"] <= high]
    read = [tuple(r[c] for c in columns) for r in reports.sellers_to_silver(spark, tables).collect() if low <= r["load_date"] <= high]
    assert kept and read
    assert sorted(map(tuple, jobs.rewrite_silver_days(spark, tables).collect()), key=str) == sorted(kept + read, key=str)


def test_repairing_twice_changes_nothing(spark, scratch_dir):
    paths = jobs.SellerLake(**{name: f"{scratch_dir}/{name}" for name in ("silver", "lines", "gold", "days", "log")})
    past = [(f"b{day}{hour}", "centro", at(day).date(), at(day, hour), *HISTORY[0][:8]) for day in (1, 5, 6, 9) for hour in (10, 14)]
    jobs.store_past_batches(spark.createDataFrame(past, SCHEMAS["seller_batches"]), paths.silver)
    pages = spark.createDataFrame(report("r5", at(5), f"ANA\n{sale(7)}\n{sale(7)}") + report("r9", at(9), f"ANA\n{sale(9)}"), SCHEMAS["report_pages"])
    for _ in range(2):
        jobs.backfill_seller_silver(spark, pages, "2024-03-05", "2024-03-06", paths)
        stored = jobs.read_seller_silver(spark, paths.silver).select("load_date", "doc_id", "numero_venda").collect()
        # Day 6 has no report any more; days 1 and 9 lie outside.
        assert sorted(map(tuple, stored)) == [(at(1).date(), "b114", "1"), (at(5).date(), "r5", "7"), (at(5).date(), "r5", "7"), (at(9).date(), "b914", "1")]


@pytest.mark.parametrize("lost", ["gold", "days"])
def test_a_store_that_lost_its_files_fails_before_writing(spark, scratch_dir, lost):
    paths = detail_refresh.DetailPaths(gold=f"{scratch_dir}/gold", days=f"{scratch_dir}/days", checkpoint="")
    sheets = spark.createDataFrame(workbook("w1", at(5), ["Data"], ["05/03/2024"]), SCHEMAS["sheet_rows"])
    detail_refresh.apply_workbooks(spark, sheets.limit(0), paths)
    assert not os.path.exists(paths.gold)  # nothing to write leaves no empty store behind
    detail_refresh.apply_workbooks(spark, sheets, paths)

    def files(folder):
        return [os.path.join(root, f) for root, _, names in os.walk(folder) for f in names if f.endswith((".parquet", ".crc"))]

    for file in files(f"{scratch_dir}/{lost}"):
        os.remove(file)
    other = files(f"{scratch_dir}/{'days' if lost == 'gold' else 'gold'}")
    with pytest.raises(FileNotFoundError):
        detail_refresh.apply_workbooks(spark, sheets, paths)
    assert files(f"{scratch_dir}/{lost}") == [] and all(map(os.path.exists, other))
