"""Removal of passages that repeat the same words over and over.

A run is a stretch of words in which every word equals the one a fixed number
of places before it: a sentence pasted in a loop, or a list that starts again
and again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run holds its period at least this often, so each of its words occurs at least as often in it.
REPEATS = 3

MIX = np.uint64(0x9E3779B97F4A7C15)

RUNS = "doc_id long, runs array<struct<start long, length long, period long>>, text string"


def frequent_segments(words: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Segments in which every word occurs three times or more, within the segment itself.

    A word that is rarer cannot belong to a run and splits its segment.  The
    parts are examined in turn, since a word may be frequent in the whole but
    not in a part, until no part splits any more.  Segments under ``shortest``
    words are left out.

    Whether a word is frequent shows in the places of its neighbouring
    occurrences, so nothing is counted anew.  Segments are searched from both
    ends inwards, which costs no more than the smaller part split off.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    ordered = words[order]

    def occurrence(away: int) -> np.ndarray:
        """Where each word occurs ``away`` occurrences later (earlier if negative); outside the text if nowhere."""
        place = np.full(n, n if away > 0 else -1)
        size = abs(away)
        same = ordered[size:] == ordered[:-size]
        earlier, later = order[:-size][same], order[size:][same]
        place[earlier if away > 0 else later] = later if away > 0 else earlier
        return place

    if n < shortest:
        return []
    before2, before, after, after2 = (occurrence(away) for away in (-2, -1, 1, 2))
    waiting, stable = [(0, n)], []
    while waiting:
        start, end = waiting.pop()
        if end - start < shortest:
            continue
        searched, size = 0, 512
        cuts = []
        while not cuts and 2 * searched < end - start:
            left = start + searched, min(start + searched + size, end)
            right = max(end - searched - size, left[1]), end - searched
            for a, b in (left, right):
                rare = (after2[a:b] >= end) & (before2[a:b] < start) & ((before[a:b] < start) | (after[a:b] >= end))
                cuts += (np.flatnonzero(rare) + a).tolist()
            searched += size
            size *= 2
        if cuts:
            waiting += [(a + 1, b) for a, b in zip([start - 1, *cuts], [*cuts, end], strict=True)]
        else:
            stable.append((start, end))
    return stable


def equal_ahead(first: np.ndarray, second: np.ndarray) -> int:
    """How many words two arrays have in common from their start on."""
    done, size = 0, 64
    while done < min(len(first), len(second)):
        a, b = first[done : done + size], second[done : done + size]
        differ = np.flatnonzero(a[: len(b)] != b[: len(a)])
        if len(differ):
            return done + int(differ[0])
        done += size
        size *= 2
    return min(len(first), len(second))


def lag_scan(words: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """All runs of a segment as (start, length, period).

    For each lag the segment is cut into stretches of that length.  A run with
    this period holds two neighbouring stretches in full, and they are equal;
    their checksums come from one running sum.  Equal neighbours are then
    followed word by word in both directions.  All lags together compare about
    n log n stretches.
    """
    n = len(words)
    powers = np.cumprod(np.full(n, MIX))
    codes = (words.astype(np.uint64) + np.uint64(1)) * MIX
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes ^ (codes >> np.uint64(31))) * powers)])
    reach = np.zeros(n, np.int64)  # the furthest end of the runs found so far that hold a word
    runs = []
    for lag in range(1, n // REPEATS + 1):
        stretches = np.diff(sums[::lag])
        starts = np.flatnonzero(stretches[1:] == stretches[:-1] * powers[lag - 1]) * lag
        followed = 0
        # Within a run of a smaller period every multiple of that period fits too; it is no new run.
        for i in starts[reach[starts] < starts + 2 * lag].tolist():
            if i + 2 * lag <= followed:
                continue
            ahead = equal_ahead(words[i:], words[i + lag :])
            if ahead < lag:  # equal checksums of different words
                continue
            start = i - equal_ahead(words[:i][::-1], words[lag : lag + i][::-1])
            followed = i + ahead + lag
            if followed - start >= max(shortest, REPEATS * lag):
                runs.append((start, followed - start, lag))
                reach[start:followed] = np.maximum(reach[start:followed], followed)
    return runs


def periodic_runs(words: list[bytes], shortest: int) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), by start, then period."""
    last = dict(zip(words, range(len(words)), strict=True))
    numbers = np.fromiter(map(last.__getitem__, words), np.int64, len(words))
    return sorted(
        (start + a, length, period) for a, b in frequent_segments(numbers, shortest) for start, length, period in lag_scan(numbers[a:b], shortest)
    )


def collapse_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """Find runs of repeated words and keep the first period of each.

    Words are parted by white space (space and the control characters tab to
    carriage return).  A run is a stretch of words with a smallest period that
    it holds three times or more, of ``shortest`` words at least, as long as it
    can be.  Runs may overlap.

    Returns ``doc_id``, ``runs`` (start as word number from 0, length and
    period in words, by start, then period) and ``text``: the words that no run
    holds after its first period, joined by single spaces.  A null, empty or
    blank text has no runs and an empty text.  Repeated rows are each treated
    for themselves, other columns are not looked at, an empty table gives no rows.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                found, texts = [], []
                for text in part.column("text").cast(pa.binary()).to_pylist():
                    words = (text or b"").split()
                    runs = periodic_runs(words, shortest)
                    if runs:
                        kept = np.ones(len(words), bool)
                        for start, length, period in runs:
                            kept[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept).tolist()]
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    texts.append(b" ".join(words))
                run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(found, pa.list_(run)), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "text"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RUNS)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The strongest run of each document, and digests of all runs and of the text left.

    The strongest run holds its period most often, compared exactly; ties go to
    the first, then to the shorter period.  Without runs its columns are null.
    """
    # Runs come by start, then period, so only a truly stronger one takes the place.
    strongest = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.select("doc_id", "runs", "text", strongest.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
