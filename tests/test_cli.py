"""The command-line refresh of one load day for named branches."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from storeledger import cli
from storeledger.plans import jobs
from storeledger.plans.reports import sellers_to_silver
from storeledger.streaming.seller_refresh import read_gold


def test_refresh_one_day(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.001")
    silver_all = sellers_to_silver(spark, tables)
    pick = silver_all.groupBy("filial", "load_date").count().orderBy(F.desc("count"), "filial", "load_date").first()
    profile = pick["filial"].replace("_", " ")
    lake = os.path.join(scratch_dir, "lake")
    assert cli.main(["--tables", tables, "--lake", lake, "--run-date", str(pick["load_date"]),
                     "--profiles", f" {profile} , ,"], spark=spark) == 0
    silver = jobs.read_seller_silver(spark, os.path.join(lake, "silver", "venda_vendedores"))
    expected = silver_all.where((F.col("filial") == pick["filial"]) & (F.col("load_date") == pick["load_date"]))
    assert sorted(map(tuple, silver.select(*expected.columns).collect()), key=str) == sorted(
        map(tuple, expected.collect()), key=str)
    gold = read_gold(spark, os.path.join(lake, "gold", "venda_vendedores"))
    days = {r["sale_day"] for r in gold.where(F.col("filial") == pick["filial"]).collect()}
    assert days
