"""Runs of repeated words against a search over all periods, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from storeledger.llm import periodic_runs


def runs_by_trying(words, shortest):
    """Every maximal stretch of every period, its smallest one, found word by word."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(shortest, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    rnd = random.Random(11)
    texts = [[], ["a"], ["a"] * 24, ["a"] * 23, ["a", "b"] * 12 + ["a"], ["a", "a", "b"] * 9]
    for size in (2, 3, 5, 40):
        for _ in range(60):
            words = []
            while len(words) < rnd.choice([30, 90, 200]):
                part = [f"w{rnd.randrange(size)}" for _ in range(rnd.randint(1, 12))]
                words += part * rnd.choice([1, 1, 2, 3, 4, 9])
            texts.append(words)
    # Every word thrice near its neighbours: rare words at the ends split the text one by one.
    texts.append([str(k + j) for k in range(400) for j in range(3)])
    return texts


@pytest.mark.parametrize("shortest", [6, 24])
def test_runs_equal_a_search_over_all_periods(shortest):
    total = 0
    for words in made_up_texts():
        expected = runs_by_trying(words, shortest)
        assert periodic_runs.periodic_runs([w.encode() for w in words], shortest) == expected
        total += len(expected)
    assert total > 300


def test_surviving_segments_hold_every_word_three_times():
    for words in made_up_texts():
        numbers = np.array([hash(w) for w in words], np.int64)
        segments = periodic_runs.frequent_segments(numbers, 6)
        for start, end in segments:
            assert np.unique(numbers[start:end], return_counts=True)[1].min() >= 3
        for start, length, _ in runs_by_trying(words, 6):
            assert any(a <= start and start + length <= b for a, b in segments)


def test_long_texts_of_few_words_stay_fast():
    words = [b"a"] * 200_000 + [b"%d" % (i % 50_000) for i in range(200_000)]
    assert periodic_runs.periodic_runs(words, 24) == [(0, 200_000, 1), (200_000, 200_000, 50_000)]


def test_collapsed_texts_and_digests(spark):
    loop = "one two three " * 10
    texts = [None, "", " \n\t", "no run here", f"Start {loop}end", "x " * 30 + "y " * 40, "é\x85b " * 30, loop.upper()]
    rows = [(i, t, 7, "r") for i, t in enumerate(texts)] + [(3, "no run here", 7, "r"), (None, "a " * 24, 7, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string").repartition(3)
    collapsed = periodic_runs.collapse_runs(docs)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["text"]) for r in collapsed.collect()) == [
        (-1, "a"), (0, ""), (1, ""), (2, ""), (3, "no run here"), (3, "no run here"), (4, "Start one two three end"),
        (5, "x y"), (6, "é\x85b"), (7, "ONE TWO THREE"),
    ]
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(collapsed).collect()}
    for doc_id, text in enumerate(texts):
        runs = runs_by_trying([w for w in (text or "").encode().split()], 24)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        got = digests[doc_id]
        assert (got["n_runs"], got["start"], got["length"], got["period"]) == (len(runs), *best)
        assert got["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert got["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert periodic_runs.run_digests(periodic_runs.collapse_runs(docs.limit(0))).count() == 0
