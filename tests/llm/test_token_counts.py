"""Token counts against the tokenizers library, on odd texts and with hardly any room for words."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from storeledger.llm import token_counts

TEXTS = [
    None, "", " ", "\n\n  \n", "a", " a", "a  b   c ", "it's we'll 'tis I'M they'd've", "x" * 5000, "ab" * 40 + " " + "ab" * 40,
    "tabs\tand\r\nlines\x0b\x0c end", "\x00\x1c\x1d a\x1fb", "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>c ", "<|endoftext|", "1234 56,78.90%",
    "é è́ ñandú", "漢字かな交じり文 と spaces", "😀😀 👩‍👩‍👧", "a\x85b c  d", "naïve <|endoftext|>  façade ", "!?!? ...--- ''s 's",
]


def made_up_rows():
    rnd = random.Random(2)
    alphabet = "abcdeXYZ019 .,'!\n\té漢 "
    texts = TEXTS + ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(200))) for _ in range(150)]
    return [(i, text, 5, "k") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizers(spark, tokenizer_file):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows + rows[:3] + [(None, "a b", 1, "k")], "doc_id long, text string, n_tokens int, part string")
    encode = Tokenizer.from_file(tokenizer_file).encode
    expected = sorted((str(i), len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in docs.collect())
    # The table of frequent parts changes the speed only: none, few, and all.
    for frequent, per_task in ((1, 1), (20, 8), (32_768, 4_096)):
        got = token_counts.count_tokens(docs.repartition(3), tokenizer_file, frequent, per_task).collect()
        assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in got) == expected
    assert token_counts.count_tokens(docs.limit(0), tokenizer_file).count() == 0


def test_full_table_forgets_rare_parts_only(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        lengths = token_counts.PartLengths(f.read(), {" the": 1}, room=4)
    encode = lengths.encode.tokenizer.encode
    for part in ("a", "b", " the", "c", "d", "e", "x" * 99, "a", " the", "é", "x" * 99, "a"):
        assert lengths.count([part, "a"]) == len(encode(part, add_special_tokens=False).ids) + 1
        assert lengths[" the"] == 1 and "x" * 99 not in lengths and len(lengths) <= 5


def test_frequent_parts_come_from_all_texts(spark, tokenizer_file):
    docs = spark.createDataFrame([(i, f"common word{i} common") for i in range(50)], "doc_id long, text string").repartition(5)
    with open(tokenizer_file, encoding="utf-8") as f:
        assert token_counts.frequent_parts(docs, f.read(), size=3, per_task=10, counted=12) == [" common", " word", "common"]
