"""Token counts of whole texts by looking up the lengths of their parts."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeledger.llm.texts import read_documents
from storeledger.llm.word_tables import STRETCH, byte_pieces

# The parts into which a byte-level tokenizer cuts plain ASCII before it joins bytes: words, numbers,
# short endings, other signs and white space.
ASCII_PATTERN = r" ?[A-Za-z]+| ?[0-9]+|'(?:s|t|re|ve|m|ll|d)| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
ASCII_PARTS = re.compile(ASCII_PATTERN, re.ASCII)

# Parts longer than this are counted but not kept: they hardly ever come back.
LONGEST_KEPT = 64


class TextParts:
    """Cuts texts into parts that the tokenizer treats each for itself."""

    def __init__(self, tokenizer_json: str):
        special = sorted((token.content for token in Tokenizer.from_str(tokenizer_json).get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None

    def __call__(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        # Every second piece is a special string, a part of its own.
        return [part for i, piece in enumerate(self.special.split(text)) for part in ([piece] if i % 2 else self._plain(piece))]

    def _plain(self, text: str) -> list[str]:
        # Other scripts are cut at white space only, so that no table of letters has to agree with the tokenizer's.
        return (ASCII_PARTS if text.isascii() else STRETCH).findall(text)


class PartEncoder:
    """Number of tokens of single parts."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        # tiktoken encodes a short string several times as fast, from the same vocabulary, if the order of
        # ids is the order of joining.  Letters outside ASCII are left to the tokenizer's own tables.
        self.quick = None
        model = json.loads(tokenizer_json)["model"]
        joined = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if all(a < b for a, b in pairwise(joined)) and not model.get("ignore_merges"):
            pieces = byte_pieces(tokenizer_json)
            ranks = {pieces[i]: i for piece, i in model["vocab"].items() if piece not in self.special}
            self.quick = tiktoken.Encoding("parts", pat_str=ASCII_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, part: str) -> int:
        if self.quick and part.isascii() and part not in self.special:
            return len(self.quick.encode_ordinary(part))
        return len(self.tokenizer.encode(part, add_special_tokens=False).ids)


class PartLengths(dict):
    """Number of tokens of each part: the frequent ones for good, the others as long as there is room."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int], room: int = 400_000):
        super().__init__(frequent)
        self.encode = PartEncoder(tokenizer_json)
        self.frequent = frequent
        self.most = len(frequent) + room

    def __missing__(self, part: str) -> int:
        length = self.encode(part)
        if len(part) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
                self.update(self.frequent)
            self[part] = length
        return length

    def count(self, parts: list[str]) -> int:
        return sum(map(self.__getitem__, parts))


@lru_cache(maxsize=1)
def part_lengths(tokenizer_json: str, frequent: Broadcast) -> PartLengths:
    """One table for all tasks of a Python worker."""
    return PartLengths(tokenizer_json, frequent.value)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def frequent_parts(docs: DataFrame, tokenizer_json: str, size: int, per_task: int, counted: int = 200_000) -> list[str]:
    """The ``size`` most frequent parts of all texts, about.

    Every task counts the parts of its texts and passes on the ``per_task``
    most frequent ones only, so the parts themselves are never shuffled.  Parts
    met once among many texts are passed over, and a task that holds more than
    ``counted`` parts forgets the rarer half.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, counts = TextParts(tokenizer_json), Counter()
        for part in slices(batches):
            met = Counter(chain.from_iterable(parts(text or "") for text in part.column("text").to_pylist()))
            counts.update({p: n for p, n in met.items() if n > 1 and len(p) <= LONGEST_KEPT})
            if len(counts) > counted:
                counts = Counter(dict(counts.most_common(counted // 2)))
        best = counts.most_common(per_task)
        yield pa.record_batch([pa.array([p for p, _ in best], pa.string()), pa.array([n for _, n in best], pa.int64())], ["part", "times"])

    times = docs.select("text").mapInArrow(count, "part string, times long").groupBy("part").agg(F.sum("times").alias("times"))
    return [row["part"] for row in times.orderBy(F.desc("times"), "part").limit(size).collect()]


def count_tokens(docs: DataFrame, tokenizer_file: str, frequent: int = 32_768, per_task: int = 4_096) -> DataFrame:
    """Number of tokens of every text, as the byte-level tokenizer in ``tokenizer_file`` gives them.

    Returns ``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens``, one
    row for each row of ``docs``.  Nothing is added to a text, and special
    strings inside it are one token each.  A null text counts as empty: no
    bytes, no tokens.  Repeated rows are counted like any other, other columns
    are not looked at, an empty table gives no rows.

    Texts are cut into the parts that the tokenizer treats each for itself.  A
    table with the lengths of the ``frequent`` most frequent parts goes to every
    executor; other parts are encoded once and then remembered by each Python
    worker.  The table's size does not depend on the data, and what it holds
    changes the speed only, never a count.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    common = frequent_parts(docs, tokenizer_json, frequent, per_task)
    encode = PartEncoder(tokenizer_json)
    table = docs.sparkSession.sparkContext.broadcast({part: encode(part) for part in common})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, known = TextParts(tokenizer_json), part_lengths(tokenizer_json, table)
        for part in slices(batches):
            counts = [known.count(parts(text or "")) for text in part.column("text").to_pylist()]
            yield pa.record_batch([part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sized = docs.select(F.col("doc_id").cast("long"), "text", n_bytes.alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they are more than ``limit``."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_documents(spark, tables_dir), tokenizer_file)
    return counts.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
