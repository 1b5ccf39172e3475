"""Command line for a scheduled refresh.

    python -m storeledger.cli --tables DIR --lake DIR --run-date 2025-03-05 --profiles "Centro, Norte"

Runs, for every named branch (none means the default branch) and the given
load day, the seller flow (latest report of the day to Silver, then Silver to
Gold) and the detail flow (latest workbook of the day to Silver, then to
Gold).  ``--scope detail`` runs the detail flow only.  The printed log tells what
each step loaded and which branches had no delivery.  Branches are a column
of one Spark plan, not a loop; the run day is explicit, never the clock, so
any past day can be backfilled.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators import deliveries as D
from storeledger.plans import jobs
from storeledger.plans.runs import resolve_profiles
from storeledger.sources.tables import read_table
from storeledger.session import tune


def branches_of(spark: SparkSession, profiles: str | None, run_date: str, scope: str) -> DataFrame:
    """The (filial, load_date) pairs a run refreshes, from its comma list of branch names."""
    request = spark.createDataFrame(
        [(0, dt.datetime.now(), dt.date.fromisoformat(run_date), profiles, scope)],
        "run_id bigint, requested_at timestamp_ntz, run_date date, profiles string, scope string",
    )
    return resolve_profiles(request).select("filial", F.col("run_date").alias("load_date"))


def refresh(spark: SparkSession, tables_dir: str, lake_dir: str, run_date: str, profiles: str | None,
            scope: str = "full") -> dict[str, DataFrame]:
    """Run the refresh of one load day for the named branches; return the load logs."""
    wanted = branches_of(spark, profiles, run_date, scope)
    seller_lake = jobs.SellerLake(
        silver=os.path.join(lake_dir, "silver", "venda_vendedores"),
        lines=os.path.join(lake_dir, "silver", "venda_vendedores_linhas"),
        gold=os.path.join(lake_dir, "gold", "venda_vendedores"),
        days=os.path.join(lake_dir, "gold", "venda_vendedores_dias"),
        log=os.path.join(lake_dir, "log"),
    )
    detail_lake = jobs.DetailLake(
        silver=os.path.join(lake_dir, "silver", "venda_detalhado"),
        gold=os.path.join(lake_dir, "gold", "venda_detalhado"),
        days=os.path.join(lake_dir, "gold", "venda_detalhado_dias"),
    )
    logs = {}
    without_input = []
    sheets = read_table(spark, tables_dir, "sheet_rows").where(F.col("load_date") == F.to_date(F.lit(run_date)))
    sheet_docs = D.documents(sheets).join(wanted, ["filial", "load_date"], "left_semi").select("doc_id")
    without_input.append(branches_without(wanted, sheets, "detail"))
    day_sheets = sheets.join(sheet_docs, "doc_id", "left_semi")
    logs["detail_silver"] = jobs.load_detail_silver(spark, day_sheets, detail_lake)
    latest = D.latest_arrival_per_day(day_sheets).select("doc_id")
    logs["detail_gold"] = jobs.publish_detail_gold(spark, day_sheets.join(latest, "doc_id", "left_semi"), detail_lake)
    if scope == "full":
        pages = read_table(spark, tables_dir, "report_pages").where(F.col("load_date") == F.to_date(F.lit(run_date)))
        page_docs = D.documents(pages).join(wanted, ["filial", "load_date"], "left_semi").select("doc_id")
        without_input.append(branches_without(wanted, pages, "sellers"))
        day_pages = pages.join(page_docs, "doc_id", "left_semi")
        logs["seller_silver"] = jobs.load_seller_silver(spark, day_pages, seller_lake)
        silver = jobs.read_seller_silver(spark, seller_lake.silver).join(wanted, ["filial", "load_date"], "left_semi")
        batch = silver.withColumn("batch_id", F.concat(F.lit("run-"), F.lit(run_date))).withColumn(
            "loaded_at", F.current_timestamp().cast("timestamp_ntz"))
        history = read_table(spark, tables_dir, "seller_history")
        logs["seller_gold"] = jobs.publish_seller_gold(spark, history, batch, seller_lake)
    logs["without_input"] = reduce(DataFrame.union, without_input)
    return logs


def branches_without(wanted: DataFrame, landed: DataFrame, flow: str) -> DataFrame:
    """The wanted branch days for which nothing was delivered."""
    return wanted.join(D.documents(landed), ["filial", "load_date"], "left_anti").select(F.lit(flow).alias("flow"), "filial", "load_date")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of the landing tables")
    parser.add_argument("--lake", required=True, help="root folder of the Silver and Gold tables")
    parser.add_argument("--run-date", required=True, help="load day to refresh, yyyy-MM-dd")
    parser.add_argument("--profiles", default=None, help="comma list of branch names; empty means the default branch")
    parser.add_argument("--scope", default="full", choices=["full", "detail"])
    args = parser.parse_args(argv)
    session = spark or tune(SparkSession.builder.appName("storeledger-refresh").getOrCreate())
    logs = refresh(session, args.tables, args.lake, args.run_date, args.profiles, args.scope)
    for name, log in logs.items():
        print(name)
        log.show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
