"""A byte-level convolutional network that scores the quality of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.texts import held_out, read_documents, text_slices

WIDTH, STRIDE = 8, 4  # bytes of a chunk, and from one chunk to the next
FILLER = 256  # code of the places behind the end of a text


def chunk_codes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay texts out so that each begins a chunk of its own; also the number of each text's first chunk."""
    chunks = np.maximum(1, -(-np.diff(starts) // STRIDE)) + WIDTH // STRIDE - 1
    first = np.concatenate([[0], np.cumsum(chunks)])
    codes = np.full(first[-1] * STRIDE + WIDTH, FILLER, np.int16)
    for place, start, end in zip((first[:-1] * STRIDE).tolist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        codes[place : place + end - start] = data[start:end]
    return codes, first


@dataclass
class ByteConvolution:
    """Filters over overlapping chunks of bytes, the largest response of each, and a logistic unit on top."""

    embedding: np.ndarray  # code, dimension
    filters: np.ndarray  # place in the chunk, dimension, filter
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def tables(self) -> np.ndarray:
        """Contribution of each code at each place of a chunk to each filter."""
        return (self.embedding @ self.filters).astype(np.float32)

    def responses(self, tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
        n = (len(codes) - WIDTH) // STRIDE
        total = np.zeros((n, tables.shape[2]), np.float32)
        for place in range(WIDTH):
            total += tables[place].take(codes[place::STRIDE][:n], axis=0)
        return total

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.tanh(pooled + self.bias) @ self.weights + self.offset[0]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, n_filters: int = 24, steps: int = 1000, seed: int = 7) -> ByteConvolution:
    """Fit the network by gradient descent; with one class only, it answers with the share of good texts."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    net = ByteConvolution(
        rng.normal(0, 0.5, (257, 8)),
        rng.normal(0, 0.3, (WIDTH, 8, n_filters)),
        np.full(n_filters, -1.0),
        np.zeros(n_filters) if len(set(labels.tolist())) < 2 else rng.normal(0, 0.3, n_filters),
        np.array([np.log(share / (1 - share))]),
    )
    if len(set(labels.tolist())) < 2:
        return net
    parameters = [net.embedding, net.filters, net.bias, net.weights, net.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    while step < steps:
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 48)):
            step += 1
            rate = 0.01 * max(0.05, 1 - step / steps)
            starts = np.concatenate([[0], np.cumsum([len(texts[i]) for i in batch])])
            codes, first = chunk_codes(np.frombuffer(b"".join([texts[i] for i in batch]), np.uint8), starts)
            response = net.responses(net.tables(), codes)
            best = np.array([response[a:b].argmax(0) + a for a, b in zip(first[:-1], first[1:], strict=True)])
            active = np.tanh(np.take_along_axis(response, best, 0) + net.bias)
            error = (1 / (1 + np.exp(-np.clip(active @ net.weights + net.offset[0], -30, 30))) - labels[batch]) / len(batch)
            back = error[:, None] * net.weights * (1 - active**2)
            on_tables = np.zeros((WIDTH, 257, n_filters))
            columns = np.broadcast_to(np.arange(n_filters), best.shape)
            for place in range(WIDTH):
                np.add.at(on_tables[place], (codes[best * STRIDE + place], columns), back)
            gradients = [
                (on_tables @ net.filters.transpose(0, 2, 1)).sum(0),
                net.embedding.T @ on_tables,
                back.sum(0),
                active.T @ error + 1e-4 * net.weights,
                np.array([error.sum()]),
            ]
            for p, g, (mean, square) in zip(parameters, gradients, moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g**2 - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def training_texts(docs: DataFrame, labels: DataFrame, max_documents: int = 6000, max_chars: int = 30_000) -> tuple[list[bytes], np.ndarray]:
    """A sample of labelled documents outside the held-out fold, picked by the hash of their ids.

    A text of more than ``max_chars`` characters gives an excerpt of that length
    from a place that its id picks; repeated ids give one text.
    """
    picked = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 5, 0))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    # At most max_documents rows of two numbers, so every executor can hold them.
    place = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - max_chars + 1, F.lit(1)))
    rows = (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(picked), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min(F.substring("text", place.cast("int"), F.lit(max_chars))).alias("text"))
        .toPandas()
        .sort_values("doc_id")
    )
    return [t.encode() for t in rows["text"]], rows["quality"].to_numpy(float)


def text_scores(tables: np.ndarray, net: ByteConvolution, texts: pa.Array) -> np.ndarray:
    scores = np.zeros(len(texts))
    for first, last, data, starts in text_slices(texts, 1 << 17):
        codes, chunk = chunk_codes(data, starts)
        pooled = np.maximum.reduceat(net.responses(tables, codes), chunk[:-1], axis=0)
        scores[first:last] = net.probability(pooled)
    return scores


def score(docs: DataFrame, net: ByteConvolution) -> DataFrame:
    """Probability that a text is good, for every row of ``docs``; a null text counts as empty."""
    tables = net.tables()

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(text_scores(tables, net, batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score_batches, "doc_id long, score double")


def keep_good(docs: DataFrame, net: ByteConvolution, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``."""
    tables = net.tables()

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(tables, net, batch.column("text")) >= threshold))

    return docs.mapInArrow(filter_batches, docs.schema)


def classify(docs: DataFrame, labels: DataFrame, max_documents: int = 6000, max_chars: int = 30_000, threshold: float = 0.3) -> DataFrame:
    """Train on labelled documents and score all of ``docs``.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from ``threshold`` on), one row for each row of ``docs``.

    The network learns from at most ``max_documents`` labelled documents, from
    ``max_chars`` characters of each at most, and never from the held-out fifth.  Scoring
    covers every byte of every text.  Without labels every score is 0.5.
    """
    net = train(*training_texts(docs, labels, max_documents, max_chars))
    return score(docs, net).select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    return classify(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
