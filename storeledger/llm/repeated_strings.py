"""Removal of strings that occur earlier in the corpus, found by distributed prefix doubling.

The method of suffix arrays by prefix doubling: strings at many positions get
names, equal names for equal strings; Spark sorts the (name, position) pairs,
positions with a unique name are settled, and the others get names for longer
strings from the names at growing offsets, until the threshold is reached.

Only some positions need to be sorted.  Every string of the threshold length
picks the position in it whose half-length string has the smallest name, so
equal strings pick the same place and a text keeps one position in 25 or so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeledger.llm.fingerprints import names, sliding
from storeledger.llm.texts import NO_ID, read_documents, text_slices, work_table

FILLER = 256
NAMED = "name long, longer long, doc_id long, at long, repeated boolean"
ROWS_IN_MEMORY = 1_000_000
NOTHING = np.uint64(2**64 - 1)


class Positions:
    """Names of the half-length strings of a run of texts, with filler between the texts."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, half: int):
        self.half, self.lengths = half, np.diff(starts)
        self.begins = starts[:-1] + half * np.arange(1, len(starts))
        codes = np.full(len(data) + half * (len(starts) + 1), FILLER, np.int16)
        valid = np.zeros(len(codes), bool)
        for to, start, end in zip(self.begins.tolist(), starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            codes[to : to + end - start] = data[start:end]
            valid[to : max(to, to + end - start - 2 * half + 1)] = True
        self.names = names(codes, half)
        # The smallest name in each full-length string, and 0 where none begins.
        self.smallest = np.where(valid[: len(self.names) - half], sliding(np.minimum, self.names, half + 1), np.uint64(0))

    def picked(self) -> np.ndarray:
        """Positions that some full-length string picks."""
        around = sliding(np.maximum, np.concatenate([np.zeros(self.half, np.uint64), self.smallest, np.zeros(self.half, np.uint64)]), self.half + 1)
        return np.flatnonzero(around == self.names)

    def in_text(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the text and offset in it."""
        text = np.searchsorted(self.begins, places, "right") - 1
        return text, places - self.begins[text]


def settle_repeats(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Mark positions whose string has an earlier twin in the same task.

    They need no further comparison and get names of their own, so that a
    string with very many copies sends few rows to any one task.
    """
    name, longer, doc_id, at = (np.concatenate(column) for column in zip(*found, strict=True))
    order = np.lexsort((at, doc_id, longer, name))
    name, longer, doc_id, at = name[order], longer[order], doc_id[order], at[order]
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (longer[1:] != longer[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(name)), 0))
    repeated = (doc_id != doc_id[first]) | (at != at[first])
    name = np.where(repeated, (doc_id * 0x9E3779B97F4A7C1 + at) * 0x5851F42D4C957F2D, name)
    return pa.record_batch([pa.array(c) for c in (name, longer, doc_id, at, repeated)], ["name", "longer", "doc_id", "at", "repeated"])


def gathered(rows: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Settle repeats over as many rows at a time as memory allows."""
    found, size = [], 0
    for columns in rows:
        found.append(columns)
        size += len(columns[0])
        if size >= ROWS_IN_MEMORY:
            yield settle_repeats(found)
            found, size = [], 0
    if found:
        yield settle_repeats(found)


def sampled_positions(half: int):
    """Picked positions with their half-length name and the name of all that lies within reach of them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            ids, versions = batch.column("key").to_numpy(), batch.column("version").to_numpy()
            for first, _, data, starts in text_slices(batch.column("text"), 1 << 18):
                if len(data) < 2 * half:
                    continue
                positions = Positions(data, starts, half)
                picked = positions.picked()
                # The names before, at and behind the position name the string three times as long.
                name = positions.names
                reach = np.minimum(picked + half, len(name) - 1)
                longer = (name[picked - half] * np.uint64(0xD6E8FEB86659FD93) ^ name[reach]) * np.uint64(0xCA5A826395121157) ^ name[picked]
                text, offset = positions.in_text(picked)
                yield name[picked].view(np.int64), longer.view(np.int64), ids[first + text], (versions[first + text] << 32) + offset

    return lambda batches: gathered(rows(batches))


def open_strings(half: int):
    """Full-length strings that only a comparison of their own can settle, named by their two halves."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            ids, versions, edges = batch.column("key").to_numpy(), batch.column("version").to_numpy(), batch.column("edges")
            for first, last, data, starts in text_slices(batch.column("text"), 1 << 18):
                positions = Positions(data, starts, half)
                edge_names = np.full(len(positions.names), NOTHING)
                for i in range(first, last):
                    places = edges[i].values.to_numpy() + positions.begins[i - first]
                    edge_names[places] = positions.names[places]
                begin = np.flatnonzero((positions.smallest == sliding(np.minimum, edge_names, half + 1)) & (positions.smallest != 0))
                text, offset = positions.in_text(begin)
                yield (
                    positions.names[begin].view(np.int64),
                    positions.names[begin + half].view(np.int64),
                    ids[first + text],
                    (versions[first + text] << 32) + offset,
                )

    return lambda batches: gathered(rows(batches))


def by_document(found: DataFrame, **lists: Column) -> DataFrame:
    """Collect the offsets found in each document; their number is bounded by its length."""
    offset = F.col("at").bitwiseAND(2**32 - 1).cast("int")
    return found.groupBy(F.col("doc_id").alias("key"), F.shiftright("at", 32).alias("version")).agg(
        *[F.collect_list(F.when(condition, offset)).alias(name) for name, condition in lists.items()]
    )


def whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Keep characters of which only some bytes are to go."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(lead) or lead[0]:
        return removed
    return np.repeat(np.logical_and.reduceat(removed, lead), np.diff(np.append(lead, len(data))))


def cut_repeats(reach: int, keep_characters: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("text", "covered", "repeats")]
            kept, totals = [], []
            for text, covered, repeats in zip(*columns, strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int32)
                for places, before, behind in ((covered, reach // 2, reach), (repeats, 0, reach)):
                    if places.is_valid and len(places.values):
                        places = places.values.to_numpy()
                        np.add.at(change, np.maximum(places - before, 0), 1)
                        np.add.at(change, np.minimum(places + behind, len(data)), -1)
                removed = np.cumsum(change[:-1]) > 0
                if keep_characters and removed.any():
                    removed = whole_characters(data, removed)
                kept.append(data[~removed].tobytes())
                totals.append((len(data), int(removed.sum()), int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum())))
            counts = zip(*totals, strict=True) if totals else [[]] * 3
            yield pa.record_batch(
                [batch.column("document"), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in counts]],
                ["document", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return cut


def remove_repeats(docs: DataFrame, min_bytes: int = 100, keep_characters: bool = False) -> DataFrame:
    """Cut every byte covered by a string of ``min_bytes`` that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further to the
    front of the same one; strings are compared as they stand in the input.
    Returns ``document`` (all columns but the text), ``kept`` (the remaining
    bytes), ``n_bytes`` of the input, ``n_removed`` and ``n_spans`` (removed
    runs), one row per row of ``docs``.  With ``keep_characters`` a character is cut whole or not at all,
    so ``kept`` stays valid UTF-8.

    Null texts are empty, a null id comes before all others.  Rows that repeat
    id and text are one document: each comes back with the same result.  Rows
    that share only the id are compared in an order fixed by their content.
    ``min_bytes`` must be even.
    """
    if min_bytes % 2 or min_bytes < 4:
        raise ValueError("min_bytes must be an even number from 4 on")
    half = min_bytes // 2
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"),
        F.shiftright(F.crc32(F.coalesce("text", F.lit("")).cast("binary")), 1).alias("version"),
        "text",
    )

    # Half-length strings at picked positions: those with a unique name are settled.
    same_name = Window.partitionBy("name")
    shared = (
        texts.select("key", "version", "text")
        .mapInArrow(sampled_positions(half), NAMED)
        .withColumns({"n": F.count("*").over(same_name), "mixed": F.min("longer").over(same_name) != F.max("longer").over(same_name)})
        .where("repeated or n > 1")
    )
    # Of equal surroundings all but the first repeat; first ones whose name has other surroundings too are edges of repeats.
    in_order = Window.partitionBy("name", "longer").orderBy("doc_id", "at")
    judged = shared.withColumn("place", F.rank().over(in_order)).withColumn("covered", F.expr("repeated or place > 1")).where("covered or mixed")
    places = work_table(by_document(judged, covered=F.col("covered"), edges=~F.col("covered")), "repeat-places")

    # At the edges, full-length strings are compared one by one.
    at_edges = texts.join(places.where(F.size("edges") > 0), ["key", "version"])
    compared = at_edges.select("key", "version", "text", "edges").mapInArrow(open_strings(half), NAMED)
    later = compared.withColumn("place", F.rank().over(in_order)).where("repeated or place > 1")
    # Written, so that these shuffles are over before the texts move once more.
    repeats = work_table(by_document(later, repeats=F.lit(True)), "repeats")

    joined = texts.join(places.select("key", "version", "covered"), ["key", "version"], "left").join(repeats, ["key", "version"], "left")
    return joined.select("document", "text", "covered", "repeats").mapInArrow(
        cut_repeats(min_bytes, keep_characters),
        StructType([texts.schema["document"], *StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")]),
    )


def without_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``, and ``n_chars`` brought in line where there is one."""
    text = F.decode("kept", "UTF-8")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return remove_repeats(docs, min_bytes, keep_characters=True).select(
        *[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns]
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings of 100 bytes take from every document."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
