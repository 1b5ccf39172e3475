"""Replace-by-day merge of Silver batches into a Gold history.

One merge of a batch into Gold, per branch, is::

    gold' = (gold minus rows whose business day occurs in the batch) UNION ALL batch

It is not a keyed upsert: a sale missing from a reloaded day disappears, and
repeated rows inside a batch stay.  Days absent from the batch are untouched,
and applying a batch twice changes nothing.  The branch ``filial`` is part of
the key, and the day key is :func:`storeledger.functions.sale_day_key`, with
null days matching each other.

Applying many batches in order (load time, then ``batch_id``) has a closed
form: each (filial, sale_day) holds exactly the rows of the *last* batch that
held it, else the history rows.  The jobs use that form, so a whole backlog
of batches is merged with one aggregate and two joins instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.values import sale_day_key
from storeledger.sources.tables import SELLER_COLUMNS

GOLD_COLUMNS = SELLER_COLUMNS + ["sale_day"]


def with_sale_day(df: DataFrame, date_col: str = "data_venda") -> DataFrame:
    """Add the canonical business-day key ``sale_day``."""
    return df.withColumn("sale_day", sale_day_key(F.col(date_col)))


def with_batch_time(batches: DataFrame) -> DataFrame:
    """Add ``batch_time``, the load time of the whole batch: the greatest ``loaded_at`` of its rows.

    Rows of one batch can be written at slightly different times; a batch is
    still applied as one, at one place in the order.
    """
    if "batch_time" in batches.columns:
        return batches
    times = batches.groupBy("batch_id").agg(F.max("loaded_at").alias("batch_time"))
    return batches.join(times, "batch_id")


def apply_order(ts_col: str = "loaded_at", id_col: str = "batch_id") -> Column:
    """Sort key of batches: load time, ties by id."""
    return F.struct(F.col(ts_col).alias("ts"), F.col(id_col).alias("id"))


def same_day(left: DataFrame, right: DataFrame, extra: tuple[str, ...] = ()) -> Column:
    """Join condition: same branch, same business day (null days match), and equal ``extra`` columns."""
    cond = (left["filial"] == right["filial"]) & left["sale_day"].eqNullSafe(right["sale_day"])
    for c in extra:
        cond = cond & (left[c] == right[c])
    return cond


def batch_days(batches: DataFrame) -> DataFrame:
    """Distinct (filial, sale_day) pairs a set of batches reloads."""
    return batches.select("filial", "sale_day").distinct()


def drop_reloaded_days(history: DataFrame, batches: DataFrame) -> DataFrame:
    """History rows whose branch and day no batch reloads (null days match null)."""
    days = batch_days(batches).alias("d")
    h = history.alias("h")
    return h.join(days, same_day(h, days), "left_anti")


def last_batch_per_day(batches: DataFrame, ts_col: str = "loaded_at", id_col: str = "batch_id") -> DataFrame:
    """Per (filial, sale_day) the last batch (by load time, then id) that holds it.

    An aggregate rather than a window: partial aggregation combines a hot
    branch-day on the map side.
    """
    return batches.groupBy("filial", "sale_day").agg(
        F.max(apply_order(ts_col, id_col)).alias("_last")
    ).select("filial", "sale_day", F.col("_last.id").alias(id_col), F.col("_last.ts").alias(ts_col))


def latest_batch_rows(batches: DataFrame, ts_col: str = "loaded_at", id_col: str = "batch_id") -> DataFrame:
    """All rows, repeats included, of the last batch holding each (filial, sale_day)."""
    winners = last_batch_per_day(batches, ts_col, id_col).select("filial", "sale_day", id_col).alias("w")
    b = batches.alias("b")
    return b.join(winners, same_day(b, winners, (id_col,)), "left_semi")


def latest_sums(sums: DataFrame, ts_col: str, id_col: str) -> DataFrame:
    """Of figures summed per (filial, sale_day) and batch, those of the last batch holding each day.

    For summaries only: a window gathers all figures of a day, which is one pass less than a join.
    """
    order = apply_order(ts_col, id_col)
    last = F.max(order).over(Window.partitionBy("filial", "sale_day"))
    return sums.withColumn("_last", last).where(order == F.col("_last")).drop("_last")


def day_spans(days: DataFrame, ts_col: str = "arrival_ts", id_col: str = "doc_id") -> DataFrame:
    """When each (filial, sale_day) that a delivery brought was replaced by the next one (null: it is current).

    ``days`` has one row per delivery and day.
    """
    by_day = Window.partitionBy("filial", "sale_day").orderBy(ts_col, id_col)
    return days.withColumn("replaced_at", F.lead(ts_col).over(by_day))


def replace_days(history: DataFrame, batches: DataFrame, ts_col: str = "loaded_at", id_col: str = "batch_id",
                 columns: list[str] | None = None) -> DataFrame:
    """Gold after applying every batch to ``history`` in order, replacing whole days.

    Both inputs must carry ``filial`` and ``sale_day``.  ``columns`` selects
    the output columns (default: the Gold seller columns); a side that lacks
    a column contributes nulls.
    """
    cols = columns or GOLD_COLUMNS
    kept = drop_reloaded_days(history, batches)
    fresh = latest_batch_rows(batches, ts_col, id_col)
    return _project(kept, cols).unionByName(_project(fresh, cols))


def _project(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in cols])


def day_rows(rows: DataFrame) -> DataFrame:
    """Number of rows of each (filial, sale_day)."""
    return rows.groupBy("filial", "sale_day").agg(F.count(F.lit(1)).alias("rows"))


def merge_log(gold_days: DataFrame, batches: DataFrame, runs: DataFrame, ts_col: str = "batch_time",
              id_col: str = "batch_id") -> DataFrame:
    """What each of a series of merges did to Gold, one row per run and branch.

    ``gold_days`` are the rows per (filial, sale_day) that Gold holds before
    the first merge, ``batches`` the merged rows, and ``runs`` (``filial``,
    ``ts_col``, ``id_col``) all runs, those without rows included: they keep
    their place in the order and the branch's size.  Adds to ``runs``:
    ``added`` and ``removed`` rows, the ``days`` replaced (ascending, null
    last) and ``total``, the rows of the branch right after the run.

    Rows are counted per run, branch and day first, so the windows run over a
    summary that is far smaller than the rows.
    """
    order = apply_order(ts_col, id_col)
    per_day = batches.groupBy(id_col, "filial", "sale_day").agg(
        F.count(F.lit(1)).alias("rows"), F.max(order).alias("_order")
    ).alias("d")
    held = gold_days.select("filial", "sale_day", F.col("rows").alias("_held")).alias("h")
    # Rows of a day just before a run: those of the previous run holding it, else those Gold began with.
    by_day = Window.partitionBy("d.filial", "d.sale_day").orderBy("d._order")
    before = F.coalesce(F.lag("d.rows").over(by_day), F.col("h._held"), F.lit(0))
    replaced = per_day.join(held, same_day(per_day, held), "left").select("d.*", before.alias("_removed"))
    # Missing days sort last among structs that say first whether a day is missing.
    day = F.struct(F.col("sale_day").isNull().alias("missing"), "sale_day")
    per_run = replaced.groupBy(id_col, "filial").agg(
        F.sum("rows").alias("added"), F.sum("_removed").alias("removed"), F.sort_array(F.collect_set(day)).alias("_days")
    )
    began = gold_days.groupBy("filial").agg(F.sum("rows").alias("_began"))
    by_branch = Window.partitionBy("filial").orderBy(ts_col, id_col).rowsBetween(Window.unboundedPreceding, 0)
    added, removed = F.coalesce("added", F.lit(0)), F.coalesce("removed", F.lit(0))
    return runs.join(per_run, [id_col, "filial"], "left").join(began, "filial", "left").select(
        *runs.columns,
        added.cast("bigint").alias("added"),
        removed.cast("bigint").alias("removed"),
        F.coalesce(F.col("_days.sale_day"), F.array().cast("array<string>")).alias("days"),
        (F.coalesce("_began", F.lit(0)) + F.sum(added - removed).over(by_branch)).cast("bigint").alias("total"),
    )


def merge_counts(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch merge and branch: rows removed, rows appended, days replaced, Gold size after."""
    batches = with_batch_time(batches)
    runs = batches.groupBy("batch_id", "filial").agg(F.max("batch_time").alias("batch_time"))
    return merge_log(day_rows(history), batches, runs).select(
        "batch_id", "filial", "removed", F.col("added").alias("batch_rows"), "days", "total"
    )


def version_changes(history: DataFrame, batches: DataFrame, earlier: Column, later: Column) -> DataFrame:
    """Rows to insert and delete so that Gold as of one moment becomes Gold as of another.

    Gold at a moment holds, per (filial, sale_day), the last batch applied by
    then, else the history.  One aggregate finds that batch for both moments,
    and only days where they differ are compared: equal days cost no row.
    Rows count as a bag over :data:`GOLD_COLUMNS`; ``change`` is how many copies
    to insert, or to delete if negative, and rows that stay are left out.
    """
    def last_by(moment: Column) -> Column:
        return F.max(F.when(F.col("batch_time") <= moment, apply_order("batch_time")))["id"]

    days = batches.groupBy("filial", "sale_day").agg(last_by(earlier).alias("_before"), last_by(later).alias("_after"))
    changed = days.where(~F.col("_before").eqNullSafe(F.col("_after"))).alias("c")

    def signed(rows: DataFrame, batch_id: Column) -> DataFrame:
        """Rows of the later version count 1, those of the earlier one -1; history rows have no batch."""
        change = batch_id.eqNullSafe(F.col("c._after")).cast("int") - batch_id.eqNullSafe(F.col("c._before")).cast("int")
        rows = rows.alias("r")
        dated = rows.join(changed, same_day(rows, changed))
        return dated.select(*[F.col(f"r.{c}") for c in GOLD_COLUMNS], change.alias("change")).where("change <> 0")

    both = signed(history, F.lit(None).cast("string")).unionByName(signed(batches, F.col("r.batch_id")))
    return both.groupBy(*GOLD_COLUMNS).agg(F.sum("change").alias("change")).where("change <> 0")
