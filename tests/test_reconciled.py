"""Complete extraction, grand-total checks and superseded deliveries on hand-made reports (all names are made up)."""

from __future__ import annotations

import os
from decimal import Decimal

from storeledger.plans import detail, gold, landing, reconciled, reports
from tests.test_loads import HISTORY, at, report, sale, workbook, write_tables

BACK = "EVA  Devolução  05/03/2024  7  R$ -10,00  R$ - 0,50  R$ 0,00"


def test_complete_extraction_keeps_what_the_standard_one_loses(spark, scratch_dir):
    first = f"{sale(1)}\nLOJAS AURORA\nVendedor   Supervisor\nTotal Venda: R$ 1\nvendedor supervisor\nANA LUZ  DORA\n{BACK}\nTotal Venda:  R$ 1\n{sale(2)}"
    second = f"Pix  05/03/2024  3  R$ 1,00 R$ 0,10\tR$ 0,01\nBIA\nVENDEDOR SUPERVISOR\n{sale(4, customer='CLIENTE A')}\nRUI\nR$ 1,00"
    tables = write_tables(spark, scratch_dir, report_pages=report("r1", at(5), first, second))
    got = sorted((r["numero_venda"], r["vendedor"], r["cliente"], r["tipo_venda"], r["amount"], r["recovered"])
                 for r in reconciled.complete_report_sales(spark, tables).collect())
    ten = Decimal("10.00")
    assert got == [("1", "Desconhecido", "LEO", "Pix", ten, False), ("2", "ANA LUZ", "LEO", "Pix", ten, False),
                   ("3", "ANA LUZ", None, "Pix", Decimal("1.00"), True), ("4", "ANA LUZ", "CLIENTE A", "Pix", ten, False),
                   ("7", "ANA LUZ", "EVA", "Devolução", -ten, True)]


def test_every_standard_sale_is_among_the_complete_ones(spark, data_root):
    tables = os.path.join(data_root, "odd")
    complete = {(r["doc_id"], r["page_no"], r["line_no"]): r for r in reconciled.complete_report_sales(spark, tables).collect()}
    kept = {(r["doc_id"], r["page_no"], r["line_no"]) for r in reports.classify_report_lines(spark, tables).where("kept").collect()}
    assert kept == {key for key, r in complete.items() if not r["recovered"]} and len(kept) < len(complete)


def test_only_reports_that_add_up_are_merged(spark, scratch_dir):
    pages = [*report("good", at(5), f"{sale(1)}\n{BACK}\n{sale(2)}\ntotal   geral:  10 vendas R$ 10,00"),
             *report("wrong", at(6), f"{sale(3)}\nTOTAL GERAL: R$ 11,00"),
             *report("twice", at(7), f"{sale(4)}\nTOTAL GERAL: R$ 10,00\nTOTAL GERAL: R$ 10,00"),
             *report("unreadable", at(8), f"{sale(5)}\nLEO Pix 05/03/2024 6 R$ 1,2,3 R$ 1,00 R$ 1,00\nTOTAL GERAL: R$ 10,00"),
             *report("none", at(9), "TOTAL GERAL: R$ 0,00"), *report("returns", at(4), f"{BACK}\nTOTAL GERAL: R$ -10,00", branch="Norte")]
    tables = write_tables(spark, scratch_dir, report_pages=pages, seller_history=HISTORY)
    got = sorted(((r["filial"], r["sale_day"], r["doc_id"], r["amount"]) for r in reconciled.reconciled_sales_refresh(spark, tables).collect()), key=str)
    ten = Decimal("10.00")
    assert got == sorted([("centro", "2024-03-01", None, Decimal("2.00")), ("centro", "2024-03-05", "good", ten), ("centro", "2024-03-05", "good", ten),
                          ("centro", "2024-03-05", "good", -ten), ("norte", "2024-03-05", "returns", -ten)], key=str)


def test_superseded_deliveries(spark, scratch_dir, data_root):
    pages = [*report("r1", at(5), f"{sale(1)}\n{sale(2, '06/03/2024')}"), *report("r2", at(6), sale(1)), *report("r3", at(7), sale(2, "06/03/2024")),
             *report("r4", at(8), "nothing sold")]
    tables = write_tables(spark, scratch_dir, report_pages=pages, sheet_rows=workbook("w1", at(5), ["Data"], ["05/03/2024"], [None]) + workbook("w2", at(6), ["x"], ["y"]))
    got = {r["doc_id"]: (r["dataset"], r["days"], r["current_days"], r["superseded_at"]) for r in landing.superseded_deliveries(spark, tables).collect()}
    assert got == {"r1": ("seller", 2, 0, at(7)), "r2": ("seller", 1, 1, None), "r3": ("seller", 1, 1, None), "r4": ("seller", 0, 0, None),
                   "w1": ("detail", 2, 2, None), "w2": ("detail", 0, 0, None)}
    odd = os.path.join(data_root, "odd")
    rows = landing.superseded_deliveries(spark, odd).collect()
    current = {kind: sum(r["current_days"] for r in rows if r["dataset"] == kind) for kind in ("seller", "detail")}
    delivered = gold.delivered_sales(spark, odd)[0].select("filial", "sale_day").distinct().count()
    assert current == {"seller": delivered, "detail": detail.detail_gold_day_sources(spark, odd).count()}
