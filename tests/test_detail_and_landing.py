"""Workbook, capture and run queries against plain-pandas brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from storeledger.plans import detail, landing, runs
from tests.branch_names import slug

WHITE = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def header_text(cell):
    if cell is None:
        return None
    if cell["text"] is not None:
        return cell["text"]
    if cell["num"] is not None and not (isinstance(cell["num"], float) and math.isnan(cell["num"])):
        n = cell["num"]
        return str(int(n)) if n == int(n) else repr(n)
    return None


def header_name(text, i):
    if text is None:
        return f"unnamed_{i}"
    name = re.sub(r"[^a-z0-9]+", "_", text.strip(WHITE).lower())
    return name.strip("_")


def kind(cell):
    if cell is None:
        return None
    if cell["num"] is not None and not (isinstance(cell["num"], float) and math.isnan(cell["num"])):
        return "double"
    if cell["at"] is not None and not pd.isna(cell["at"]):
        return "timestamp"
    if cell["text"] is not None:
        return "string"
    return None


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def sheets(odd):
    return pd.read_parquet(os.path.join(odd, "sheet_rows.parquet"))


def model_schema(sheets):
    out = {}
    for doc_id, rows in sheets.groupby("doc_id"):
        head = rows[rows.row_no == 0]
        if head.empty:
            continue
        cells = list(head.iloc[0]["cells"])
        data = rows[rows.row_no > 0]
        for i, c in enumerate(cells):
            text = header_text(c)
            kinds = {kind(r[i]) for r in data["cells"] if i < len(r)} - {None}
            typ = kinds.pop() if len(kinds) == 1 else "string"
            out[(doc_id, i)] = (text, header_name(text, i), typ)
    return out


def test_infer_sheet_schema(spark, odd, sheets):
    got = {(r["doc_id"], r["col_no"]): (r["header"], r["name"], r["type"])
           for r in detail.infer_sheet_schema(spark, odd).collect()}
    assert got == model_schema(sheets)


def test_header_collisions_and_missing_date(spark, odd, sheets):
    schema = model_schema(sheets)
    by_doc = {}
    for (doc, i), (text, name, _) in sorted(schema.items()):
        by_doc.setdefault(doc, []).append((i, text, name))
    expected = set()
    for doc, cols in by_doc.items():
        names = [n for _, _, n in cols]
        for n in set(names):
            if n == "" or names.count(n) >= 2:
                expected.add((doc, n, tuple(t for _, t, m in cols if m == n)))
    got = {(r["doc_id"], r["name"], tuple(r["headers"])) for r in detail.header_collisions(spark, odd).collect()}
    assert got == expected
    missing = {doc for doc, cols in by_doc.items() if "data" not in [n for _, _, n in cols]}
    assert {r["doc_id"] for r in detail.missing_date_column(spark, odd).collect()} == missing


def test_gold_day_sources(spark, odd, sheets):
    schema = model_schema(sheets)
    by_doc = {}
    for (doc, i), (_, name, _) in sorted(schema.items()):
        by_doc.setdefault(doc, []).append(name)
    good = {d for d, names in by_doc.items()
            if "data" in names and "" not in names and len(set(names)) == len(names)}
    docs = sheets[sheets.doc_id.isin(good)]
    order = docs.groupby("doc_id").agg(
        ts=("arrival_ts", "max"), profile=("profile", lambda v: max((x for x in v if x is not None), default=None))
    ).reset_index()
    gold = {}
    for _, d in order.sort_values(["ts", "doc_id"]).iterrows():
        pos = by_doc[d.doc_id].index("data")
        days = {}
        for _, r in docs[(docs.doc_id == d.doc_id) & (docs.row_no > 0)].iterrows():
            cell = r["cells"][pos] if pos < len(r["cells"]) else None
            k = kind(cell)
            if k == "timestamp":
                day = pd.Timestamp(cell["at"]).strftime("%Y-%m-%d")
            elif k == "string":
                t = cell["text"]
                try:
                    day = dt.datetime.strptime(t, "%d/%m/%Y").strftime("%Y-%m-%d") if re.fullmatch(
                        r"[0-9]{2}/[0-9]{2}/[0-9]{4}", t) else t
                except ValueError:
                    day = t
            elif k == "double":
                n = cell["num"]
                day = str(int(n)) if n == int(n) else repr(n)
            else:
                day = None
            days[day] = days.get(day, 0) + 1
        for day, n in days.items():
            gold[(slug(d.profile), day)] = (d.doc_id, n)
    got = {(r["filial"], r["sale_day"]): (r["doc_id"], r["rows"])
           for r in detail.detail_gold_day_sources(spark, odd).collect()}
    assert got == gold


def test_payloads(spark, odd):
    cap = pd.read_parquet(os.path.join(odd, "captures.parquet")).drop_duplicates(["capture_id", "seq"])
    cap["is_pdf"] = [((ct or "").lower().find("application/pdf") >= 0) or bytes(c[:4]) == b"%PDF"
                     for ct, c in zip(cap.content_type, cap.content, strict=True)]
    got = {(r["capture_id"], r["seq"]): (r["is_pdf"], r["bytes"]) for r in landing.classify_payloads(spark, odd).collect()}
    assert got == {(c, s): (p, len(b)) for c, s, p, b in zip(cap.capture_id, cap.seq, cap.is_pdf, cap.content,
                                                             strict=True)}
    firsts = cap[cap.is_pdf].sort_values("seq").groupby("capture_id").head(1)
    expected = {r.capture_id: (slug(r.profile), bytes(r.content)) for r in firsts.itertuples()}
    landed = {r["capture_id"]: (r["filial"], bytes(r["content"])) for r in landing.land_seller_reports(spark, odd).collect()}
    assert landed == expected
    keys = [r["object_key"] for r in landing.land_seller_reports(spark, odd).collect()]
    assert all(re.fullmatch(r"venda_vendedores/([^/]+/)?venda_vendedores_\d{4}-\d{2}-\d{2}\.pdf", k) for k in keys)


def test_resolve_run_profiles(spark, odd):
    reqs = pd.read_parquet(os.path.join(odd, "run_requests.parquet"))
    expected = set()
    for r in reqs.itertuples():
        pieces = [p.strip(WHITE) for p in (r.profiles or "").split(",")]
        pieces = [p for p in pieces if p] or ["default"]
        seen = {}
        for i, p in enumerate(pieces, start=1):
            seen.setdefault(slug(p), i)
        expected |= {(r.run_id, s, i) for s, i in seen.items()}
    got = {(r["run_id"], r["filial"], r["pos"]) for r in runs.resolve_run_profiles(spark, odd).collect()}
    assert got == expected


def test_run_summary_counts_whole_deliveries(spark, odd):
    """Runs for documents of which some pages name no branch count the same rows as the Silver load."""
    from pyspark.sql import functions as F

    from storeledger.operators import deliveries
    from storeledger.plans.reports import seller_silver_rows
    from storeledger.sources.tables import read_table

    pages = read_table(spark, odd, "report_pages")
    mixed = pages.groupBy("doc_id").agg(F.count("profile").alias("named"), F.count("*").alias("n")).where("named > 0 and named < n")
    days = deliveries.documents(pages).join(mixed, "doc_id", "left_semi").select("filial", "load_date").distinct()
    assert days.count() > 0
    silver = seller_silver_rows(deliveries.latest_documents(pages)).join(days, ["filial", "load_date"], "left_semi")
    some = seller_silver_rows(deliveries.latest_documents(pages, days))
    assert sorted(map(tuple, some.collect()), key=str) == sorted(map(tuple, silver.select(some.columns).collect()), key=str)


def test_cells_are_listed_under_their_column(spark):
    import datetime as dt

    from storeledger.operators.workbooks import cells_long

    at = dt.datetime(2024, 3, 5, 10)
    rows = [
        (0, [("Data", None, None), ("Filial", None, None), ("Qtd.", None, None)]),
        (1, [("05/03/2024", None, None), ("x", None, None), (None, 2.0, None), ("beyond the header", None, None)]),
        (2, [(None, None, None), None, (None, 3.0, None)]),
        (3, []),
    ]
    sheets = spark.createDataFrame(
        [("w1", "Centro", at.date(), at, row_no, cells) for row_no, cells in rows],
        "doc_id string, profile string, load_date date, arrival_ts timestamp_ntz, row_no int, "
        "cells array<struct<text string, num double, at timestamp>>",
    )
    found = cells_long(sheets).select("filial", "row_no", "name", "text", "num").collect()
    assert sorted(map(tuple, found), key=str) == [
        ("centro", 1, "data", "05/03/2024", None), ("centro", 1, "qtd", None, 2.0), ("centro", 2, "qtd", None, 3.0)]
