"""Property checks: exact top-k with a hot group, independence of input partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from storeledger.operators.ranking import top_k_per_group


def test_top_k_is_exact_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", f"c{i}", rnd.randint(0, 50)) for i in range(3000)]
    rows += [(f"g{g}", f"c{i}", rnd.randint(0, 50)) for g in range(5) for i in range(rnd.randint(0, 15))]
    df = spark.createDataFrame(rows, "grp string, item string, v int")
    top = top_k_per_group(df, ["grp"], [F.col("v").desc(), F.col("item").asc()], 10, buckets=8)
    got = sorted((r["grp"], r["pos"], r["item"], r["v"]) for r in top.collect())
    expected = []
    for grp in sorted({r[0] for r in rows}):
        ranked = sorted((r for r in rows if r[0] == grp), key=lambda r: (-r[2], r[1]))[:10]
        expected += [(grp, i + 1, item, v) for i, (_, item, v) in enumerate(ranked)]
    assert got == sorted(expected)


def test_results_do_not_depend_on_input_partitioning(spark, data_root):
    import os

    from storeledger.operators import merge as M
    from storeledger.operators import reports as R
    from storeledger.sources.tables import read_table

    tables = os.path.join(data_root, "odd")
    pages = read_table(spark, tables, "report_pages")
    one = R.classify_report_lines(pages.coalesce(1))
    many = R.classify_report_lines(pages.repartition(11, F.rand(5)))
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)
    hist = M.with_sale_day(read_table(spark, tables, "seller_history"))
    batches = M.with_sale_day(read_table(spark, tables, "seller_batches"))
    a = M.replace_days(hist.coalesce(1), batches.coalesce(1))
    b = M.replace_days(hist.repartition(7, F.rand(1)), batches.repartition(13, F.rand(2)))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
