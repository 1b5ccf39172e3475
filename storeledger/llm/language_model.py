"""Prediction by partial matching: code length of whole texts under a byte-context model learned from the corpus.

A text is read as one stream: its words, a space after each, and an end.  Each
byte is predicted from the five bytes before it, whichever words they belong
to, and, as far as the corpus has not settled it there, from four, three, two,
one and none.  So the model knows what follows what across words as well as
within them.  On top it adapts to the text it reads: words that the text has
used become likelier, at the cost of new ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.texts import held_out, read_documents, work_table

# White space never occurs in words, so these codes are free: what surrounds words, and the end of a text.
EDGE, STOP = 32, 10

# Bytes in a window: one predicted, in the lowest byte of its code, and those before it.
SPAN = 6

# Words whose windows are held at once.
PART_TOKENS = 60_000

BLOCK_TOKENS = 4_000_000

# Rows that a Python worker gets at once: texts can be long.
TEXTS_AT_ONCE = 500


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word in all rows and in those to learn from."""

    def record(learned: Counter, others: Counter) -> pa.RecordBatch:
        words = [*learned, *(w for w in others if w not in learned)]
        counts = [learned[w] for w in words]
        every = [n + others[w] for w, n in zip(words, counts, strict=True)]
        return pa.record_batch([pa.array(words, pa.binary()), pa.array(every, pa.int64()), pa.array(counts, pa.int64())], ["word", "n", "learned"])

    # Each text is counted once, in the table of its kind.
    learned, others = Counter(), Counter()
    for batch in batches:
        for text, learn in zip(batch.column("text"), batch.column("learn").to_pylist(), strict=True):
            (learned if learn else others).update(words_of(text.as_py()))
            if len(learned) + len(others) > 500_000:
                yield record(learned, others)
                learned, others = Counter(), Counter()
    yield record(learned, others)


def windows(texts: list[list[bytes]]) -> np.ndarray:
    """Codes of the windows that end at each byte of the texts, in order; a text begins after spaces."""
    start = bytes([EDGE]) * (SPAN - 1)
    data = np.frombuffer(b"".join([start + b" ".join([*words, bytes([STOP])]) for words in texts]), np.uint8).astype(np.int32)
    threes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    codes = (threes[:-3].astype(np.int64) << 24) | threes[3:]
    # Only before a text does a space follow a space or an end.
    last = codes & 0xFFFF
    return codes[(last != (EDGE << 8 | EDGE)) & (last != (STOP << 8 | EDGE))]


def parts_of(texts: Iterable[pa.Scalar]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in parts of about ``PART_TOKENS`` words."""
    part, n = [], 0
    for text in texts:
        part.append(words_of(text.as_py()))
        n += len(part[-1]) + 1
        if n >= PART_TOKENS:
            yield part
            part, n = [], 0
    if part:
        yield part


def summed(pieces: list[tuple[np.ndarray, np.ndarray]], shares: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct codes in order, with the sum of their counts, from pieces that are each in order.

    Comes in shares of the codes, so that sorting takes memory for one share only.
    """
    sample = np.sort(np.concatenate([codes[::256] for codes, _ in pieces]))
    cuts = np.unique(sample[:: len(sample) // shares + 1])
    bounds = [[0, *np.searchsorted(codes, cuts).tolist(), len(codes)] for codes, _ in pieces]
    for share in range(len(cuts) + 1):
        parts = [slice(*bound[share : share + 2]) for bound in bounds]
        codes = np.concatenate([piece[0][part] for piece, part in zip(pieces, parts, strict=True)])
        if len(codes):
            counts = np.concatenate([piece[1][part] for piece, part in zip(pieces, parts, strict=True)])
            order = np.argsort(codes, kind="stable")
            codes = codes[order]
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            yield codes[first], np.add.reduceat(counts[order], first, dtype=counts.dtype)


def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each block of documents, and how often texts to learn from have them; a task holds whole blocks."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        for block in np.unique(blocks).tolist():
            rows = batch.filter(pa.array(blocks == block))
            learn = rows.column("learn")
            for times, chosen in ((0, pc.invert(learn)), (1, learn)):
                for part in parts_of(rows.filter(chosen).column("text")):
                    codes, counts = np.unique(windows(part), return_counts=True)
                    found.setdefault(block, []).append((codes, counts * times))
            if len(found[block]) > 40:
                found[block] = [*summed(found[block])]
    while found:
        block, pieces = found.popitem()
        for codes, counts in summed(pieces):
            whole = pa.record_batch([pa.array(np.full(len(codes), block)), pa.array(codes), pa.array(counts)], ["block", "code", "learned"])
            for first in range(0, len(codes), 100_000):
                yield whole.slice(first, 100_000)


def escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability of every symbol after one context, given the probabilities after the next shorter one.

    Each distinct symbol gives half an occurrence to the escape.  Symbols that
    the context knows are excluded from the shorter one, and the others share
    what is left.
    """
    seen = counts > 0
    if not seen.any():
        return shorter
    total = counts.sum()
    return np.where(seen, (counts - 0.5) / total, seen.sum() / 2 / total * shorter / max(1e-12, 1 - shorter[seen].sum()))


class ShortContexts:
    """Log probability (base 10) of a byte after the two before it."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        seen = np.unique(np.concatenate([codes >> 16, (codes >> 8) & 255, codes & 255, [EDGE, STOP]]))
        self.size = len(seen) + 1  # the last one stands for every byte never seen
        self.index = np.full(256, len(seen), np.int64)
        self.index[seen] = np.arange(len(seen))
        three = np.zeros((self.size,) * 3)
        three[self.index[codes >> 16], self.index[(codes >> 8) & 255], self.index[codes & 255]] = counts
        after_none = escape(three.sum((0, 1)), np.full(self.size, 1 / 256))
        after_one = [escape(row, after_none) for row in three.sum(0)]
        table = [[escape(row, shorter) for row, shorter in zip(rows, after_one, strict=True)] for rows in three]
        self.table = np.log10(np.array(table)).astype(np.float32).ravel()

    def scores(self, codes: np.ndarray) -> np.ndarray:
        i = self.index
        return self.table[(i[codes >> 16] * self.size + i[(codes >> 8) & 255]) * self.size + i[codes & 255]].astype(float)


def window_chances(counted: DataFrame, short: ShortContexts) -> DataFrame:
    """Probability of the last byte of each window (``code``, ``learned``) after the others, as ``chance``.

    As in ``escape``: every distinct byte seen after a context gives half an
    occurrence to the next shorter context, which shares them out among the
    bytes not seen there.
    """
    shared = counted.sparkSession.sparkContext.broadcast(short)

    def after_two(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = 10 ** shared.value.scores(batch.column("code").to_numpy() & 0xFFFFFF)
            yield batch.append_column("shorter", pa.array(chances))

    chances = None
    for size in range(4, SPAN + 1):
        code = F.col("code").bitwiseAND(F.lit((1 << 8 * size) - 1))
        level = counted.groupBy(code.alias("code")).agg(F.sum("learned").alias("learned"))
        if chances is None:
            level = level.mapInArrow(after_two, "code long, learned long, shorter double")
        else:
            level = level.withColumn("rest", F.col("code").bitwiseAND(F.lit((1 << 8 * (size - 1)) - 1)))
            level = level.join(chances.select(F.col("code").alias("rest"), F.col("chance").alias("shorter")), "rest")
        context = Window.partitionBy(F.shiftright("code", 8))
        seen = F.col("learned") > 0
        total, distinct = F.sum("learned").over(context), F.count(F.when(seen, 1)).over(context)
        excluded = F.sum(F.when(seen, F.col("shorter"))).over(context)
        escaped = distinct / 2 / total * F.col("shorter") / F.greatest(1 - excluded, F.lit(1e-12))
        chance = F.when(seen, (F.col("learned") - 0.5) / total).when(total > 0, escaped).otherwise(F.col("shorter"))
        chances = level.select("code", chance.alias("chance"))
    return chances


def token_scores(texts: list[list[bytes]], known: pd.Index, scores: np.ndarray) -> np.ndarray:
    """Log probability of each word with the space after it, and of each text's end, in order."""
    codes = windows(texts)
    last = codes & 255
    ends = np.flatnonzero((last == EDGE) | (last == STOP))
    return np.add.reduceat(scores[known.get_indexer(codes)], np.append(0, ends[:-1] + 1))


def adapted(at: np.ndarray, learned_scores: np.ndarray, trust: float) -> float:
    """Log probability of a text, given its words' numbers and the log probability of each word and the end where they stand.

    The text's own words are the longest context: a word used before is
    predicted by its occurrences, and the escape to the learned contexts weighs
    as much as ``trust`` words.
    """
    order = np.argsort(at, kind="stable")
    in_order = at[order]
    new = np.ones(len(at), bool)
    new[1:] = in_order[1:] != in_order[:-1]
    places = np.arange(len(at))
    used = places - np.maximum.accumulate(np.where(new, places, 0))
    scores = learned_scores[order] + np.log10(trust)
    scores = np.where(new, scores, np.log10(used + 10.0**scores + new))
    return float(scores.sum() + learned_scores[-1] + np.log10(trust) - np.log10(np.arange(len(at) + 1) + trust).sum())


def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each block of documents; a task holds whole blocks."""
    blocks: dict[int, set[bytes]] = {}
    for batch in batches:
        for block, text in zip(batch.column("block").to_pylist(), batch.column("text"), strict=True):
            blocks.setdefault(block, set()).update(words_of(text.as_py()))
    for block, words in blocks.items():
        words = list(words)
        for first in range(0, len(words), 100_000):
            part = words[first : first + 100_000]
            yield pa.record_batch([pa.array([block] * len(part), pa.int64()), pa.array(part, pa.binary())], ["block", "word"])


def score_texts(docs: DataFrame, learn: Column, trust: float = 400.0) -> DataFrame:
    """Score every text under a model learned from the rows where ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    smoothed word frequencies) and ``score`` (under the byte contexts), one row
    for each row of ``docs``.  A null text is empty and has its end only.
    Without rows to learn from, every byte is equally likely.

    Word and context counts cover all learned texts and never leave the cluster.
    Documents are dealt into blocks of a few million words; each block receives
    the counts of its own distinct words and the scores of its own windows.
    Contexts of up to two bytes have at most 256^3 nodes, whatever the corpus,
    so the driver and every executor can hold them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = texts.select("text", "learn").mapInArrow(count_words, "word binary, n long, learned long")
    words = work_table(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")), "word-counts", TEXTS_AT_ONCE)
    totals = words.agg(F.sum("n"), F.sum("learned"), F.count(F.when(F.col("learned") > 0, 1))).first()
    n_ends = texts.where("learn").count()
    train_tokens = (totals[1] or 0) + n_ends
    distinct_tokens = totals[2] + (n_ends > 0)

    blocks = 1 + (totals[0] or 0) // BLOCK_TOKENS
    dealt = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "doc_id", "text", "learn").repartition("block")
    used = work_table(dealt.mapInArrow(count_windows, "block long, code long, learned long"), "windows", TEXTS_AT_ONCE)
    counted = work_table(used.groupBy("code").agg(F.sum("learned").alias("learned")), "window-counts")
    last_three = F.col("code").bitwiseAND(F.lit(0xFFFFFF)).alias("code")
    contexts = counted.where("learned > 0").groupBy(last_three).agg(F.sum("learned").alias("n")).toPandas()
    short = ShortContexts(contexts["code"].to_numpy(np.int64), contexts["n"].to_numpy(float))

    def score_block(texts: pa.Table, known: pa.Table) -> pa.Table:
        by_window = known.filter(known.column("word").is_null())
        window_index, window_scores = pd.Index(by_window.column("code").to_numpy()), np.log10(by_window.column("chance").to_numpy())
        known = known.filter(known.column("word").is_valid())
        spelled_words = known.column("word").to_pylist()
        place = dict(zip(spelled_words, range(len(spelled_words)), strict=True))
        learned = known.column("learned").to_numpy()
        by_count = np.log10(learned + 1.0)
        smoothing = np.log10(train_tokens + distinct_tokens + 1.0)
        rows = []
        for part in parts_of(texts.column("text")):
            scores = token_scores(part, window_index, window_scores)
            for words in part:
                at = np.array([place[w] for w in words], np.int64)
                n = len(at) + 1
                base = by_count[at].sum() + np.log10(n_ends + 1.0) - n * smoothing
                rows.append((n, int((learned[at] > 0).sum()) + (n_ends > 0), float(base), adapted(at, scores[:n], trust)))
                scores = scores[n:]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)] if rows else [[]] * 4
        return pa.table([texts.column("doc_id"), *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    block_words = dealt.mapInArrow(distinct_words, "block long, word binary").join(words.select("word", "learned"), "word")
    block_windows = used.select("block", "code").join(window_chances(counted, short), "code")
    known = block_words.unionByName(block_windows, allowMissingColumns=True)
    scored = dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        lambda key, left, right: score_block(left, right), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from all but the held-out seventh."""
    left_out = held_out(F.col("doc_id"), 7, 2)
    return score_texts(read_documents(spark, tables_dir), ~left_out).select(
        "doc_id", left_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
