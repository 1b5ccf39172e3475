"""Top-k per group that stays balanced when one group is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    pos_col: str = "pos", buckets: int = 32) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k in ``pos_col``.

    Two phases: the top ``k`` of each (group, hash bucket) first, then the
    top ``k`` among those ``k * buckets`` candidates per group.  A group with
    millions of rows is spread over ``buckets`` tasks instead of one, and the
    result is exact because every row of the global top ``k`` is in the top
    ``k`` of its bucket.  ``order`` must be a total order for a unique answer.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    salted = df.withColumn("_bucket", salt)
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    candidates = salted.withColumn("_local_pos", F.row_number().over(local)).where(F.col("_local_pos") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        candidates.withColumn(pos_col, F.row_number().over(final))
        .where(F.col(pos_col) <= k)
        .drop("_bucket", "_local_pos")
    )
