"""Seller-report extraction: golden report, edge cases and a sequential model."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from storeledger.operators import reports as R
from storeledger.plans import reports as RP
from storeledger.sources.tables import read_table

ACME = R.ReportLayout(letterhead_words=("ACME",))
M = "R$ 10,00  R$ 0,50  R$ 0,10"

# An invented two-page report (names and numbers are made up for the test).
GOLDEN_PAGE_1 = f"""ACME LTDA  CNPJ 00.000.000/0001-00
05/03/2024
EARLY BIRD  Pix  05/03/2024  100  {M}
Vendedor     Supervisor
   ANA SOUZA      CARLA DIAS
Cliente  Tipo  Data  Valor
JOAO DA SILVA  A-Vista  05/03/2024  00101  R$ 1.234,56  R$ 61,73  R$ 12,35
CLIENTE PADRAO  Pix  05/03/2024  102  {M}

ACME LTDA"""
GOLDEN_PAGE_2 = f"""RUI  A Prazo  05/03/2024  103  {M}
EVA  Crédito  05/03/2024  104  {M}
IVO  Pix  05/03/2024  105  R$ -10,00  R$ 0,50  R$ 0,10
Pix  05/03/2024  106  {M}
Total Venda:  R$ 1.264,56
CLIENTE PADRAO  Pix  05/03/2024  107  {M}
LEO  Pix  05/03/2024  108  {M}
BIA LIMA
TOTAL  VENDA:  R$ 0,00
NOT A HEADER
ZOE  Pix  06/03/2024  109  {M}
TOTAL VENDA: R$ 10,00
ACME OUTLET
MAX  Pix  06/03/2024  110  {M}"""

PAGE_SCHEMA = "doc_id string, profile string, load_date date, arrival_ts timestamp_ntz, page_no int, text string"


def pages_df(spark, rows):
    import datetime as dt

    day = dt.date(2024, 3, 5)
    ts = dt.datetime(2024, 3, 5, 10, 0)
    return spark.createDataFrame([(d, p, day, ts, n, t) for d, p, n, t in rows], PAGE_SCHEMA)


def kept_rows(spark, rows, layout=ACME):
    classified = R.classify_lines(R.explode_lines(pages_df(spark, rows)), layout)
    sales = R.with_sale_fields(classified.where("kept"))
    return sorted(
        (r["doc_id"], r["seller"], r["cliente"], r["tipo_venda"], r["numero_venda"])
        for r in sales.collect()
    )


def test_golden_report(spark):
    got = kept_rows(spark, [("d1", "Centro", 1, GOLDEN_PAGE_1), ("d1", "Centro", 2, GOLDEN_PAGE_2)])
    assert got == sorted(
        [
            ("d1", "Desconhecido", "EARLY BIRD", "Pix", "100"),
            ("d1", "ANA SOUZA", "JOAO DA SILVA", "A-Vista", "00101"),
            ("d1", "ANA SOUZA", "CLIENTE PADRAO", "Pix", "102"),
            ("d1", "ANA SOUZA", "RUI  A", "Prazo", "103"),
            ("d1", "ANA SOUZA", "LEO", "Pix", "108"),
            ("d1", "BIA LIMA", "ZOE", "Pix", "109"),
            ("d1", "BIA LIMA", "MAX", "Pix", "110"),
        ]
    )


def test_sections_and_totals(spark):
    classified = R.classify_lines(
        R.explode_lines(pages_df(spark, [("d1", "Centro", 1, GOLDEN_PAGE_1), ("d1", "Centro", 2, GOLDEN_PAGE_2)])),
        ACME,
    )
    sections = sorted((r["seller"], r["sales"]) for r in R.seller_sections(classified).collect())
    assert sections == [("ANA SOUZA", 4), ("BIA LIMA", 2)]
    totals = {r["line_no"]: (r["printed"], r["extracted"], r["kept"]) for r in
              R.report_total_reconciliation(classified).collect()}
    assert str(totals[5][0]) == "1264.56" and str(totals[5][1]) == "1264.56" and totals[5][2] == 4
    assert str(totals[12][0]) == "10.00" and str(totals[12][1]) == "20.00" and totals[12][2] == 2
    reasons = {r["line_no"]: r["reason"] for r in R.dropped_sale_lines(classified).collect()}
    assert reasons == {6: "noise_while_waiting", 4: "no_match", 3: "no_match", 2: "no_match"}


def test_edge_cases(spark):
    # Invented documents: an empty page between pages, tabs and no-break spaces,
    # a malformed sale that becomes the seller, a report without sales, and two
    # documents whose state must not mix.
    tabbed = "JOANA\tPix\t07/03/2024\t7\tR$ 1,00\tR$ 0,10\tR$ 0,01"
    rows = [
        ("a", "X", 1, "ACME\nVendedor  Supervisor\nPEDRO  CHEFE\n" + tabbed),
        ("a", "X", 2, ""),
        ("a", "X", 3, None),
        ("a", "X", 4, "TOTAL VENDA: R$ 1,00\nXX  Pix  07/03/2024  8  R$ 1,00 R$ 0,10\n" + tabbed),
        ("b", "Y", 1, "ACME\nVendedor\nTOTAL VENDA: R$ 0,00"),
        ("c", "Z", 1, "  \u00a0 MARIA  LUZ\u00a0  \n" + tabbed + "\nLIA\u00a0Pix\u00a007/03/2024\u00a09\u00a0R$\u00a01,00 R$ 0,10 R$ 0,01"),
    ]
    got = kept_rows(spark, rows)
    assert got == [
        ("a", "PEDRO", "JOANA", "Pix", "7"),
        ("a", "XX", "JOANA", "Pix", "7"),
        ("c", "MARIA", "JOANA", "Pix", "7"),
        ("c", "MARIA", "LIA", "Pix", "9"),
    ]


def test_preview_keeps_raw_lines(spark):
    text = "\n".join(f"  line {i}" for i in range(40))
    df = R.preview_lines(pages_df(spark, [("d", "X", 1, text), ("d", "X", 2, "other")]), 35)
    rows = sorted((r["line_idx"], r["text"]) for r in df.collect())
    assert len(rows) == 35 and rows[0] == (0, "  line 0") and rows[-1] == (34, "  line 34")


def test_state_does_not_cross_documents(spark):
    rows = [("a", "X", 1, "VENDEDORA UM\nCLIENTE A  Pix  01/01/2024  1  " + M), ("b", "X", 1, "COMPRADOR B  Pix  01/01/2024  2  " + M)]
    got = kept_rows(spark, rows)
    assert got == [("a", "VENDEDORA UM", "CLIENTE A", "Pix", "1"), ("b", "Desconhecido", "COMPRADOR B", "Pix", "2")]


def test_rendered_sales_are_read_back(spark):
    """Known sales, written as a report would print them, come back with their seller (all names are made up)."""
    sellers = ["ANA SOUZA", "BIA LIMA", "CAIO REIS"]
    rows, sales = [], []
    for d in range(12):
        lines = ["ACME LTDA  CNPJ 1"]
        for s, seller in enumerate(sellers[: 1 + d % 3]):
            lines += ["Vendedor  Supervisor", f"{seller}   DORA CHEFE", "Cliente  Tipo  Data  Valor"]
            for n in range(d % 4 + s):
                number = str(1000 * d + 10 * s + n)
                lines.append(f"FREGUES {n}   Pix   05/03/2024   {number}   {M}")
                sales.append((f"d{d}", seller, f"FREGUES {n}", "Pix", number))
            lines.append("Total Venda:  R$ 1,00")
        middle = len(lines) // 2
        rows += [(f"d{d}", "X", 1, "\n".join(lines[:middle])), (f"d{d}", "X", 2, "\n".join(lines[middle:]))]
    assert sorted(kept_rows(spark, rows)) == sorted(sales)


def test_more_pages_are_dealt_over_more_tasks(spark, data_root, monkeypatch):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "report_pages")
    assert R.explode_lines(pages).rdd.getNumPartitions() <= 8
    expected = sorted(map(tuple, R.classify_report_lines(pages).collect()))
    monkeypatch.setattr(R, "PAGE_BYTES_PER_TASK", 2_000)
    assert R.explode_lines(pages).rdd.getNumPartitions() > 16
    assert sorted(map(tuple, R.classify_report_lines(pages).collect())) == expected


def test_a_task_orders_a_bounded_share_of_the_pages(spark, data_root, monkeypatch):
    pages = read_table(spark, os.path.join(data_root, "sf0.001"), "report_pages")
    size = int(pages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    monkeypatch.setattr(R, "PAGE_BYTES_PER_TASK", size // 20)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        # Fewer shares than the session's partitions, and still not merged.
        assert R.explode_lines(pages).rdd.getNumPartitions() >= 20
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_noise_is_told_as_by_its_pattern(spark):
    layout = R.AURORA_LAYOUT
    lines = ["LOJAS \t AURORA SA", "LOJAS", "AV. DOS IPES 1", "VALOR TOTAL", "VALOR  COMISSÃO", "VALOR", "01/02/2024", "01/02/2024 1",
             "VENDEDOR", "VENDEDOR   SUPERVISOR", "VENDEDOR SUPERVISOR X", "SUPERVISOR", "ANA SUPERVISOR", "A@B", "FONE (88) 1", "ANA", None]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    found = df.select(R.is_noise_line(df.line, layout), df.line.rlike(R.noise_pattern(layout))).collect()
    assert [r[0] for r in found] == [r[1] for r in found] and {r[0] for r in found} == {True, False, None}
