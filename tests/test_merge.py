"""Replace-by-day merge: hand-made cases, idempotence and the sequential fold."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from storeledger.operators import merge as M

SCHEMA = "filial string, sale_day string, v int"
BATCH_SCHEMA = "batch_id string, loaded_at timestamp_ntz, filial string, sale_day string, v int"


def rows(df):
    return sorted(((r["filial"], r["sale_day"], r["v"]) for r in df.select("filial", "sale_day", "v").collect()), key=str)


def merge(history, batches):
    return M.replace_days(history, batches, columns=["filial", "sale_day", "v"])


def test_one_batch(spark):
    history = spark.createDataFrame([("a", "d1", 1), ("a", "d2", 2), ("a", None, 3), ("b", "d2", 4)], SCHEMA)
    t = dt.datetime(2024, 1, 1, 10)
    batch = spark.createDataFrame(
        [("k", t, "a", "d2", 20), ("k", t, "a", "d2", 20), ("k", t, "a", None, 30), ("k", t, "a", "d3", 40)],
        BATCH_SCHEMA,
    )
    expected = sorted([("a", "d1", 1), ("b", "d2", 4), ("a", "d2", 20), ("a", "d2", 20), ("a", None, 30),
                       ("a", "d3", 40)], key=str)
    assert sorted(rows(merge(history, batch)), key=str) == expected
    counts = {(r["batch_id"], r["filial"]): (r["removed"], r["batch_rows"], r["days"], r["total"])
              for r in M.merge_counts(history, batch).collect()}
    assert counts == {("k", "a"): (2, 4, ["d2", "d3", None], 5)}


def test_empty_sides(spark):
    history = spark.createDataFrame([("a", "d1", 1)], SCHEMA)
    empty_batch = spark.createDataFrame([], BATCH_SCHEMA)
    assert rows(merge(history, empty_batch)) == [("a", "d1", 1)]
    t = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([("k", t, "a", "d1", 5)], BATCH_SCHEMA)
    assert rows(merge(spark.createDataFrame([], SCHEMA), batch)) == [("a", "d1", 5)]


def test_same_batch_twice_changes_nothing(spark):
    history = spark.createDataFrame([("a", "d1", 1), ("a", "d2", 2)], SCHEMA)
    t = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([("k", t, "a", "d2", 7), ("k", t, "a", "d2", 7)], BATCH_SCHEMA)
    once = merge(history, batch)
    twice = merge(once, batch)
    assert rows(once) == rows(twice)


def sequential(history, batches):
    """Apply batches one by one in (loaded_at, batch_id) order, in plain Python."""
    state = list(history)
    by_id = {}
    for b, t, f, d, v in batches:
        by_id.setdefault((t, b), []).append((f, d, v))
    for key in sorted(by_id):
        batch = by_id[key]
        days = {(f, d) for f, d, _ in batch}
        state = [r for r in state if (r[0], r[1]) not in days] + batch
    return sorted(state, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_closed_form_equals_sequential_replay(spark, seed):
    rnd = random.Random(seed)
    branches, days = ["a", "b", "c"], ["d1", "d2", "d3", None]
    history = [(rnd.choice(branches), rnd.choice(days), rnd.randint(0, 5)) for _ in range(30)]
    batches = []
    for i in range(12):
        t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 5))
        for _ in range(rnd.randint(0, 6)):
            batches.append((f"b{i:02d}", t, rnd.choice(branches), rnd.choice(days), rnd.randint(10, 99)))
    h = spark.createDataFrame(history, SCHEMA)
    b = spark.createDataFrame(batches, BATCH_SCHEMA)
    expected = sequential(history, batches)
    assert sorted(rows(merge(h, b)), key=str) == expected
    union_form = M.latest_batch_rows(b).select("filial", "sale_day", "v").unionByName(
        M.drop_reloaded_days(h, b).select("filial", "sale_day", "v"))
    assert sorted(rows(union_form), key=str) == expected


def test_missing_column_gives_nulls(spark):
    history = spark.createDataFrame([("a", "d1", 1)], SCHEMA)
    t = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([("k", t, "a", "d2", 2, "x")], BATCH_SCHEMA + ", extra string")
    merged = M.replace_days(history, batch, columns=["filial", "sale_day", "v", "extra"])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", "d1", 1, None), ("a", "d2", 2, "x")]


def replay(history, batches, until=None):
    """Apply batches one by one, each at the greatest load time of its rows; counts of every merge beside Gold."""
    state, log = list(history), {}
    times = {}
    for b, t, *_ in batches:
        times[b] = max(t, times.get(b, t))
    for _, batch_id in sorted((t, b) for b, t in times.items() if until is None or t <= until):
        rows = [tuple(r) for b, _, *r in batches if b == batch_id]
        for filial in {r[0] for r in rows}:
            mine = [r for r in rows if r[0] == filial]
            days = {r[1] for r in mine}
            kept = [r for r in state if r[0] != filial or r[1] not in days]
            removed = len(state) - len(kept)
            state = kept + mine
            log[batch_id, filial] = (removed, len(mine), sorted(days, key=lambda d: (d is None, d or "")), sum(r[0] == filial for r in state))
    return state, log


def given_rows(spark, data_root):
    from storeledger.plans import gold

    tables = f"{data_root}/odd"
    rest = [c for c in M.GOLD_COLUMNS if c not in ("filial", "sale_day")]
    history = [tuple(r) for r in gold.history(spark, tables).select("filial", "sale_day", *rest).collect()]
    batches = [tuple(r) for r in gold.batches(spark, tables).select("batch_id", "loaded_at", "filial", "sale_day", *rest).collect()]
    return tables, history, batches, ["filial", "sale_day", *rest]


def test_gold_equals_a_replay_where_rows_of_a_batch_differ_in_time(spark, data_root):
    from storeledger.plans import gold

    tables, history, batches, columns = given_rows(spark, data_root)
    assert len({(b, t) for b, t, *_ in batches}) > len({b for b, *_ in batches})
    state, log = replay(history, batches)
    assert sorted(map(tuple, gold.sellers_to_gold(spark, tables).select(*columns).collect()), key=str) == sorted(state, key=str)
    counts = gold.merge_counts(spark, tables).collect()
    assert {(r["batch_id"], r["filial"]): (r["removed"], r["batch_rows"], r["days"], r["total"]) for r in counts} == log
    earlier, _ = replay(history, batches, dt.datetime(2025, 10, 1))
    assert sorted(map(tuple, gold.gold_as_of(spark, tables).select(*columns).collect()), key=str) == sorted(earlier, key=str)


@pytest.mark.parametrize("moments", [("2025-10-01 00:00:00", "2026-01-01 00:00:00"), ("2000-01-01 00:00:00", "2099-01-01 00:00:00"),
                                     ("2026-01-01 00:00:00", "2025-03-05 12:00:00"), ("2025-06-01 00:00:00", "2025-06-01 00:00:00")])
def test_changes_turn_one_version_into_the_other(spark, data_root, moments):
    from storeledger.plans import gold

    tables, history, batches, columns = given_rows(spark, data_root)
    earlier, later = (collections.Counter(replay(history, batches, dt.datetime.fromisoformat(m))[0]) for m in moments)
    changes = gold.gold_changes_between(spark, tables, *moments).select(*columns, "change").collect()
    assert len({tuple(r)[:-1] for r in changes}) == len(changes) and all(r["change"] for r in changes)
    for *row, change in changes:
        earlier[tuple(row)] += change
    assert min(earlier.values()) >= 0 and +earlier == +later


def test_runs_without_rows_keep_their_place(spark):
    gold_days = spark.createDataFrame([("a", "d1", 4), ("a", None, 1), ("b", "d1", 2)], "filial string, sale_day string, rows long")
    at = [dt.datetime(2024, 1, day) for day in range(1, 6)]
    runs = spark.createDataFrame([("r1", "a", at[0]), ("r2", "a", at[1]), ("r3", "a", at[2]), ("r4", "c", at[3])],
                                 "batch_id string, filial string, batch_time timestamp_ntz")
    batches = spark.createDataFrame([("r1", at[0], "a", "d1"), ("r3", at[2], "a", "d1"), ("r3", at[2], "a", "d1"), ("r3", at[2], "a", None)],
                                    "batch_id string, batch_time timestamp_ntz, filial string, sale_day string")
    log = {r["batch_id"]: (r["added"], r["removed"], r["days"], r["total"]) for r in M.merge_log(gold_days, batches, runs).collect()}
    assert log == {"r1": (1, 4, ["d1"], 2), "r2": (0, 0, [], 2), "r3": (3, 2, ["d1", None], 3), "r4": (0, 0, [], 0)}
