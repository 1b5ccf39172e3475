"""Byte-pair encoding and decoding of whole texts through a table of distinct words."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.texts import read_documents
from storeledger.llm.word_tables import STRETCH, WordTable, byte_pieces

SPECIAL = "<|endoftext|>"


def stretches(text: str) -> list[str]:
    """Cut a text into the parts that a byte-level encoder treats separately; joined they give the text."""
    if SPECIAL not in text:
        return STRETCH.findall(text)
    first, *others = text.split(SPECIAL)
    parts = STRETCH.findall(first)
    for other in others:
        parts += [SPECIAL, *STRETCH.findall(other)]
    return parts


@lru_cache(maxsize=1)
def code_table(tokenizer_json: str) -> WordTable:
    """Number of ids, ids and decoded bytes of each word; one table serves all tasks of a Python worker."""
    pieces = byte_pieces(tokenizer_json)
    return WordTable(tokenizer_json, lambda ids: (len(ids), ",".join(map(str, ids)), b"".join([pieces[i] for i in ids])))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal ids joined by commas)
    and ``decoded``, one row for each row of ``docs``.  A null text counts as
    empty: no ids, an empty decoded text.  Repeated rows are encoded like any
    other; other columns are not looked at.

    Each task splits its texts into words, encodes every distinct word once
    and joins the ids back by position.  Decoding joins ids to their pieces.
    The table of words is bounded and outlives a task, so frequent words are
    encoded once in each Python worker.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = code_table(tokenizer_json)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [stretches(text.as_py() or "") for text in part.column("text")]
                table.learn(chain.from_iterable(texts))
                counts, ids, decoded = [], [], []
                for words in texts:
                    rows = [table[w] for w in words]
                    counts.append(sum([r[0] for r in rows]))
                    ids.append(",".join([r[1] for r in rows if r[0]]))
                    decoded.append(b"".join([r[2] for r in rows]).decode("utf-8", "replace"))
                yield pa.record_batch(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids string, decoded string")


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_and_decode(read_documents(spark, tables_dir), tokenizer_file)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
