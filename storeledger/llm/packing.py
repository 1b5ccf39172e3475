"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.texts import read_documents, work_table
from storeledger.llm.word_tables import WordTable

# Token that ends every document.
END_ID = 1

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class OpenSequences:
    """Open sequences in a segment tree indexed by their remaining capacity."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, sequence: int, capacity: int) -> None:
        self.open[capacity].append(sequence)
        self._count(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the fullest sequence that still has ``length`` free, with its capacity."""
        counts, node = self.counts, self.leaves + length
        while not counts[node]:
            while node & 1:  # a right child: what follows lies to the right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not counts[node]:
                node += 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.open[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset for each piece; pieces are taken from the longest down."""
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    tree, opened = OpenSequences(size), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = opened, size
            opened += 1
        sequence, capacity = found
        sequences[i], offsets[i] = sequence, size - capacity
        if capacity > lengths[i]:
            tree.put(sequence, capacity - lengths[i])
    return sequences, offsets


@lru_cache(maxsize=1)
def id_table(tokenizer_json: str) -> WordTable:
    """Ids of each word as little-endian bytes; one table serves all tasks of a Python worker."""
    return WordTable(tokenizer_json, lambda ids: struct.pack(f"<{len(ids)}I", *ids), 800_000, ends_apart=True)


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int) -> DataFrame:
    """Tokenize every text, end it with the end token and cut it into full windows and a rest."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = id_table(tokenizer_json)
        for batch in batches:
            rows = []
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                texts = [(text or b"").split() for text in part.column("text").cast(pa.large_binary()).to_pylist()]
                table.learn(chain.from_iterable(texts))
                for doc_id, words in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                    ids = b"".join(map(table.__getitem__, words)) + end
                    for start in range(0, len(ids), 4 * size):
                        piece = ids[start : start + 4 * size]
                        rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, pieces_per_group: int = 50_000) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its
    document's ids, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence, without gaps from 0.  A null or blank text is
    the end token alone.  Repeated rows are packed each for itself; an empty
    table gives no rows.

    Overlong documents are cut into full windows first.  Pieces are then spread
    at random over groups of about ``pieces_per_group``, each packed by best fit
    from the longest piece down: groups of that size fill their sequences as
    well as a single one would, whatever the number of documents.
    """
    pieces = work_table(token_pieces(docs, tokenizer_file, size), "token-pieces")
    groups = -(-pieces.count() // pieces_per_group) or 1

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        sequences, offsets = best_fit_decreasing(group["length"].tolist(), size)
        group["sequence_id"] = pd.Series(sequences, dtype="int64") + (int(key[0]) << 32)
        group["offset"] = pd.Series(offsets, dtype="int64")
        return group.drop(columns="pack_group")

    return (
        pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
        .groupBy("pack_group")
        .applyInPandas(pack_group, f"{PIECES}, sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_documents(spark, tables_dir), tokenizer_file)
