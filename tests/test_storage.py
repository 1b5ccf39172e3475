"""Storage jobs: Silver reloads and clearing, Gold publishing by touched partitions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from storeledger.plans import jobs
from storeledger.sources import lake

PAGE_SCHEMA = "doc_id string, profile string, load_date date, arrival_ts timestamp_ntz, page_no int, text string"
HIST_SCHEMA = ("vendedor string, cliente string, tipo_venda string, data_venda string, numero_venda string, "
               "valor_total string, comissao_vendedor string, comissao_supervisor string, filial string")
BATCH_SCHEMA = "batch_id string, loaded_at timestamp_ntz, " + HIST_SCHEMA


def lake_at(root):
    return jobs.SellerLake(silver=f"{root}/silver", lines=f"{root}/lines", gold=f"{root}/gold", days=f"{root}/days",
                           log=f"{root}/log")


def files_under(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                full = os.path.join(root, f)
                out[full] = os.path.getmtime(full)
    return out


def test_silver_reload_replaces_and_clears(spark, scratch_dir):
    from storeledger.operators.reports import AURORA_LAYOUT

    paths = lake_at(scratch_dir)
    day = dt.date(2024, 3, 5)
    t1, t2 = dt.datetime(2024, 3, 5, 10), dt.datetime(2024, 3, 5, 14)
    sale = "ANA  Pix  05/03/2024  1  R$ 1,00  R$ 0,10  R$ 0,01"
    first = spark.createDataFrame([("d1", "Centro", day, t1, 1, "VENDEDORA\n" + sale),
                                   ("e1", "Norte", day, t1, 1, "VENDEDORA\n" + sale),
                                   ("e0", "Norte", dt.date(2024, 3, 4), t1, 1, "VENDEDORA\n" + sale)], PAGE_SCHEMA)
    counts = jobs.load_seller_silver(spark, first, paths, AURORA_LAYOUT)
    assert sorted((r["filial"], r["rows"]) for r in counts.collect()) == [("centro", 1), ("norte", 1), ("norte", 1)]
    # A later delivery of Centro without sales clears its day; Norte keeps its rows, and the other day its files.
    other_day = {k: v for k, v in files_under(paths.silver).items() if "load_date=2024-03-04" in k}
    norte = sorted(map(tuple, jobs.read_seller_silver(spark, paths.silver).where("filial = 'norte'").collect()))
    second = first.unionByName(spark.createDataFrame([("d2", "Centro", day, t2, 1, "VENDEDORA\nnada")], PAGE_SCHEMA))
    counts = jobs.load_seller_silver(spark, second.where("profile = 'Centro'"), paths, AURORA_LAYOUT)
    assert [(r["filial"], r["doc_id"], r["rows"]) for r in counts.collect()] == [("centro", "d2", 0)]
    silver = jobs.read_seller_silver(spark, paths.silver)
    assert sorted(map(tuple, silver.collect())) == norte and len(norte) == 2
    assert {k: v for k, v in files_under(paths.silver).items() if "load_date=2024-03-04" in k} == other_day != {}
    assert len(silver.schema) == 13


def test_more_branches_take_no_more_folders(spark, scratch_dir):
    day, at = dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 10)
    text = "VENDEDORA\nANA  Pix  05/03/2024  1  R$ 1,00  R$ 0,10  R$ 0,01"
    folders = []
    for branches in (1, 12):
        paths = lake_at(f"{scratch_dir}/{branches}")
        pages = spark.createDataFrame([(f"d{i}", f"Loja {i}", day, at, 1, text) for i in range(branches)], PAGE_SCHEMA)
        jobs.load_seller_silver(spark, pages, paths)
        jobs.S.apply_deliveries(spark, pages, jobs.S.RefreshPaths(gold=paths.gold, totals=paths.days, checkpoint=""))
        assert jobs.read_seller_silver(spark, paths.silver).count() == branches
        assert jobs.read_seller_gold(spark, paths.gold).count() == branches
        folders.append([len({os.path.dirname(f) for f in files_under(p)}) for p in (paths.silver, paths.gold, paths.days)])
    assert folders == [[1, 1, 1], [1, 1, 1]]


def test_workbooks_of_more_branches_take_no_more_folders(spark, scratch_dir):
    from storeledger.sources.tables import SCHEMAS
    from storeledger.streaming import detail_refresh as detail

    at = dt.datetime(2024, 3, 5, 10)
    paths = detail.DetailPaths(gold=f"{scratch_dir}/gold", days=f"{scratch_dir}/days", checkpoint="")
    rows = [(f"w{i}", f"Loja {i}", at.date(), at, n, [(text, None, None)])
            for i in range(12) for n, text in enumerate(["Data", "05/03/2024"])]
    detail.apply_workbooks(spark, spark.createDataFrame(rows, SCHEMAS["sheet_rows"]), paths)
    assert detail.read_gold(spark, paths.gold).count() == 12
    assert [len({os.path.dirname(f) for f in files_under(p)}) for p in (paths.gold, paths.days)] == [1, 1]


def test_gold_publish_touches_only_reloaded_days(spark, scratch_dir):
    paths = lake_at(scratch_dir)
    hist = spark.createDataFrame(
        [("S", "C1", "Pix", "01/03/2024", "1", "R$ 1,00", "R$ 0,10", "R$ 0,01", "a"),
         ("S", "C2", "Pix", "02/03/2024", "2", "R$ 2,00", "R$ 0,20", "R$ 0,02", "a"),
         ("S", "C3", "Pix", "02/03/2024", "3", "R$ 3,00", "R$ 0,30", "R$ 0,03", "b")], HIST_SCHEMA)
    t = dt.datetime(2024, 3, 2, 18)
    batch = spark.createDataFrame(
        [("k1", t, "S", "C9", "Pix", "02/03/2024", "9", "R$ 9,00", "R$ 0,90", "R$ 0,09", "a"),
         ("k1", t, "S", "C9", "Pix", "02/03/2024", "9", "R$ 9,00", "R$ 0,90", "R$ 0,09", "a")], BATCH_SCHEMA)
    jobs.publish_seller_gold(spark, hist, batch.limit(0), paths)
    before = files_under(paths.gold)
    counts = jobs.publish_seller_gold(spark, hist, batch, paths)
    assert [(r["filial"], r["removed"], r["days_replaced"], r["total"]) for r in counts.collect()] == [("a", 1, 1, 3)]
    after = files_under(paths.gold)
    unchanged = [k for k in before if "sale_day=2024-03-02" not in k or "filial=b" in k]
    assert all(after.get(k) == before[k] for k in unchanged)
    gold = sorted((r["filial"], r["cliente"]) for r in jobs.read_seller_gold(spark, paths.gold).collect())
    assert gold == [("a", "C1"), ("a", "C9"), ("a", "C9"), ("b", "C3")]
    # The same batch again changes nothing.
    jobs.publish_seller_gold(spark, hist, batch, paths)
    again = sorted((r["filial"], r["cliente"]) for r in jobs.read_seller_gold(spark, paths.gold).collect())
    assert again == gold


def test_first_write_is_completed_after_an_interruption(spark, scratch_dir, monkeypatch):
    paths = lake_at(f"{scratch_dir}/interrupted")
    hist = spark.createDataFrame(
        [("S", f"C{i}", "Pix", day, str(i), "R$ 1,00", "R$ 0,10", "R$ 0,01", "a")
         for i, day in enumerate(["01/03/2024", "", None, "~"])], HIST_SCHEMA)
    none = spark.createDataFrame([], BATCH_SCHEMA)
    write = lake.write_partitions

    def stop_before_the_index(df, path, columns):
        if path == paths.days:
            raise KeyboardInterrupt
        write(df.where("cliente = 'C0'"), path, columns)

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(lake, "write_partitions", stop_before_the_index)
        jobs.publish_seller_gold(spark, hist, none, paths)
    jobs.publish_seller_gold(spark, hist, none, paths)
    assert sorted(r["cliente"] for r in jobs.read_seller_gold(spark, paths.gold).collect()) == ["C0", "C1", "C2", "C3"]
    assert sum(r["sales"] for r in spark.read.parquet(paths.days).collect()) == 4


def test_empty_and_missing_days_are_kept_apart(spark, scratch_dir):
    from storeledger.streaming import detail_refresh as detail

    paths = detail.DetailPaths(gold=f"{scratch_dir}/apart/gold", days=f"{scratch_dir}/apart/days", checkpoint="")
    sheet = "doc_id string, profile string, load_date date, arrival_ts timestamp_ntz, row_no int, cells array<struct<text string, num double, at timestamp>>"

    def workbook(name, hour, day):
        at = dt.datetime(2024, 3, 5, hour)
        return [(name, "Centro", at.date(), at, 0, [("Data", None, None), ("Cliente", None, None)]),
                (name, "Centro", at.date(), at, 1, [(day, None, None), ("ANA", None, None)])]

    for delivery in (workbook("w1", 10, None), workbook("w2", 14, "")):
        detail.apply_workbooks(spark, spark.createDataFrame(delivery, sheet), paths)
    stored = {(r["doc_id"], r["sale_day"]) for r in detail.read_gold(spark, paths.gold).collect()}
    assert stored == {("w1", None), ("w2", "")}


def test_delivery_split_over_micro_batches_ends_complete(spark, scratch_dir):
    from storeledger.streaming import seller_refresh as sellers

    root = f"{scratch_dir}/split"
    paths = sellers.RefreshPaths(gold=f"{root}/gold", totals=f"{root}/totals", checkpoint=f"{root}/checkpoint")
    day, at = dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 10)
    for page in (1, 2):
        text = f"VENDEDORA\nCLIENTE{page}  Pix  05/03/2024  {page}  R$ 1,00  R$ 0,10  R$ 0,01"
        rows = spark.createDataFrame([("d1", "Centro", day, at, page, text)], PAGE_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        sellers.start_seller_refresh(spark, f"{root}/landing", spark.createDataFrame([], HIST_SCHEMA), paths).awaitTermination()
    assert sorted(r["numero_venda"] for r in sellers.read_gold(spark, paths.gold).collect()) == ["1", "2"]


def test_backfill_replaces_only_its_range(spark, scratch_dir):
    paths = lake_at(f"{scratch_dir}/backfill")

    def report(doc_id, day, number):
        date = dt.date(2024, 3, day)
        text = f"VENDEDORA\nANA  Pix  0{day}/03/2024  {number}  R$ 1,00  R$ 0,10  R$ 0,01"
        return doc_id, "Centro", date, dt.datetime(2024, 3, day, 10), 1, text

    before = spark.createDataFrame([report(f"d{day}", day, day) for day in (4, 5, 6)], PAGE_SCHEMA)
    jobs.load_seller_silver(spark, before, paths)
    # Day 5 has a corrected report, day 6 none any more, day 4 lies outside the range.
    now = spark.createDataFrame([report("x4", 4, 40), report("x5", 5, 50)], PAGE_SCHEMA)
    counts = jobs.backfill_seller_silver(spark, now, "2024-03-05", "2024-03-06", paths)
    assert [(r["doc_id"], r["rows"]) for r in counts.collect()] == [("x5", 1)]
    stored = jobs.read_seller_silver(spark, paths.silver).collect()
    assert sorted(r["numero_venda"] for r in stored) == ["4", "50"]
    lines = spark.read.parquet(paths.lines).where("doc_id IS NOT NULL")
    assert {r["doc_id"] for r in lines.collect()} == {"d4", "x5"}


def test_backfill_empties_days_without_sales(spark, scratch_dir):
    paths = lake_at(f"{scratch_dir}/no-sales")
    day = dt.date(2024, 3, 5)
    report = spark.createDataFrame([("d1", "Centro", day, dt.datetime(2024, 3, 5, 10), 1, "VENDEDORA\nnada")], PAGE_SCHEMA)
    jobs.load_seller_silver(spark, report, paths)
    assert spark.read.parquet(paths.lines).where("doc_id IS NOT NULL").count() > 0
    jobs.backfill_seller_silver(spark, report.limit(0), "2024-03-05", "2024-03-05", paths)
    assert spark.read.parquet(paths.lines).where("doc_id IS NOT NULL").count() == 0


def test_missing_date_column_is_rejected(spark, scratch_dir):
    hist = spark.createDataFrame([], HIST_SCHEMA)
    batch = spark.createDataFrame([], BATCH_SCHEMA).drop("data_venda")
    with pytest.raises(ValueError):
        jobs.publish_seller_gold(spark, hist, batch, lake_at(scratch_dir))


def test_unreadable_history_fails(spark, scratch_dir):
    bad = os.path.join(scratch_dir, "days")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")  # a deliberately corrupted file, made up for the test
    with pytest.raises(Exception):
        lake.read_or_empty(spark, bad, jobs.S.TOTALS_SCHEMA).collect()
    assert lake.read_or_empty(spark, os.path.join(scratch_dir, "absent"), jobs.S.TOTALS_SCHEMA).count() == 0


def test_detail_publish_keeps_latest_delivery_per_day(spark, scratch_dir, data_root):
    from storeledger.plans import detail
    from storeledger.sources.tables import read_table
    from storeledger.streaming.detail_refresh import read_gold

    tables = os.path.join(data_root, "sf0.001")
    sheets = read_table(spark, tables, "sheet_rows")
    paths = jobs.DetailLake(silver=f"{scratch_dir}/dsilver", gold=f"{scratch_dir}/dgold", days=f"{scratch_dir}/ddays")
    counts = jobs.load_detail_silver(spark, sheets, paths)
    assert counts.count() > 0
    # Publish in two halves, newest first: the result must not depend on the order.
    cut = "2025-10-01"
    jobs.publish_detail_gold(spark, sheets.where(f"arrival_ts >= '{cut}'"), paths)
    jobs.publish_detail_gold(spark, sheets.where(f"arrival_ts < '{cut}'"), paths)
    got = {(r["filial"], r["sale_day"]): r["n"] for r in
           read_gold(spark, paths.gold).groupBy("filial", "sale_day").agg(F.count("*").alias("n")).collect()}
    expected = {(r["filial"], r["sale_day"]): r["rows"] for r in detail.detail_gold_day_sources(spark, tables).collect()}
    assert got == expected


def test_captured_reports_land_once(spark, scratch_dir, data_root):
    from storeledger.plans import landing
    from storeledger.sources.tables import read_table

    tables = os.path.join(data_root, "odd")
    captures = read_table(spark, tables, "captures")
    bronze_dir = os.path.join(scratch_dir, "bronze_reports")
    missing = jobs.land_captured_reports(spark, captures, bronze_dir)
    expected = landing.land_seller_reports(spark, tables)
    assert spark.read.parquet(bronze_dir).count() == expected.count()
    no_report = {r["capture_id"] for r in captures.select("capture_id").distinct().collect()} - {
        r["capture_id"] for r in expected.collect()}
    assert {r["capture_id"] for r in missing.collect()} == no_report
    jobs.land_captured_reports(spark, captures, bronze_dir)
    assert spark.read.parquet(bronze_dir).count() == expected.count()


def test_published_gold_equals_dataframe_merge(spark, scratch_dir, data_root):
    from storeledger.plans import gold
    from storeledger.sources.tables import read_table

    tables = os.path.join(data_root, "sf0.001")
    paths = lake_at(scratch_dir)
    history = read_table(spark, tables, "seller_history")
    batches = read_table(spark, tables, "seller_batches")
    jobs.publish_seller_gold(spark, history, batches, paths)
    stored = sorted(map(tuple, jobs.read_seller_gold(spark, paths.gold).collect()), key=str)
    merged = sorted(map(tuple, gold.sellers_to_gold(spark, tables).collect()), key=str)
    assert stored == merged
