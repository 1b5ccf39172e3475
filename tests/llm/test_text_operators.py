"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from storeledger.llm import (
    bpe,
    language_model,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    repeated_strings,
    word_tables,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns carry names that the operators use inside.
SCHEMA = "doc_id long, text string, key string, score int, version int"


def lower(word):
    return word.translate({i: i + 32 for i in range(65, 91)})


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    passage = "".join(rnd.choice("abcdé ") for _ in range(400))
    texts = [None, "", " \n", "a", "x" * 99, "x" * 101, "ab" * 80, passage * 2, passage[:130], "q" + passage[50:155] + "z",
             "a b c d a b c e a b c", "l\nl\n\n \nl", "é😀 ñ <|endoftext|>  it's 12", "\x1c a\x85\x85b  ", "A  b", "a B"]
    base = [rnd.choice("abcdef") + rnd.choice("klmno") for _ in range(60)]
    for _ in range(30):
        words = list(base)
        for _ in range(rnd.randint(0, 5)):
            words[rnd.randrange(60)] = f"x{rnd.randrange(99)}"
        texts.append(" ".join(words))
    return list(enumerate(texts))


def test_repeated_strings(spark, rows):
    seen, expected = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                removed[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        expected[doc_id] = bytes(b for b, r in zip(data, removed, strict=True) if not r), sum(removed)
    got = repeated_strings.remove_repeats(frame(spark, rows)).collect()
    assert {r["document"]["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in got} == expected
    cut = repeated_strings.without_repeats(frame(spark, rows))
    assert cut.columns == ["doc_id", "text", "key", "score", "version"] and cut.count() == len(rows)


def test_near_duplicates(spark, rows):
    sets = {}
    for doc_id, text in rows:
        words = [lower(w) for w in WORDS.findall(text or "")]
        sets[doc_id] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicates.near_duplicates(frame(spark, rows + rows[:5]), words=2).collect()
    assert len(got) == len(rows) + 5
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_many_near_copies_of_one_text(spark):
    rnd = random.Random(8)
    base = [f"w{rnd.randrange(500)}" for _ in range(80)]
    sets, rows = [], []
    for i in range(400):
        words = list(base)
        for _ in range(rnd.randint(0, 14)):
            words[rnd.randrange(80)] = f"x{rnd.randrange(150)}"
        rows.append((i, " ".join(words)))
        sets.append(set(zip(words, words[1:], strict=False)))
    group = list(range(400))
    for i in range(400):
        for j in range(i):
            if 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 20 < len(set(group)) < 380  # some texts stay alone
    got = near_duplicates.near_duplicates(frame(spark, rows), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))

    # Every text is compared with the first; the pairs proposed hold all similar ones not settled by that.
    pairs = spark.createDataFrame([(i, 0) for i in range(1, 400)], "u long, v long")
    texts = frame(spark, rows).selectExpr("doc_id as key", "text")
    compared = near_duplicates.compare(pairs, texts, 2)
    settled = {r["u"] for r in near_duplicates.similar(compared, 80).collect()}
    assert settled == {i for i in range(1, 400) if 10 * len(sets[i] & sets[0]) >= 8 * len(sets[i] | sets[0])}
    found = {frozenset(r) for r in near_duplicates.candidates_around_centres(compared, 80).collect()}
    for i in range(1, 400):
        for j in range(1, i):
            if not {i, j} <= settled and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j]):
                assert frozenset((i, j)) in found or sets[i] == sets[j]


def test_quality_rules(spark, rows):
    def measures(text):
        words, seen, repeated = WORDS.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORDS.search(line):
                repeated += line in seen
                seen.add(line)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = collections.Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)

    got = quality_rules.apply_rules(frame(spark, rows)).collect()
    assert {r[0]: tuple(r[1:6]) for r in got} == {i: measures(t) for i, t in rows}


def test_encoding_and_packing_match_the_tokenizers(spark, rows):
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer, texts = Tokenizer.from_file(path), dict(rows)
    for r in bpe.encode_and_decode(frame(spark, rows), path).collect():
        ids = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["ids"], r["n_tokens"]) == (",".join(map(str, ids)), len(ids))
        assert r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)

    path = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(frame(spark, rows), path, size=32).toPandas()
    for doc_id, parts in pieces.groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        parts = parts.sort_values("start")
        assert parts["length"].sum() == len(ids) == parts["doc_tokens"].iloc[0]
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(parts["start"], parts["length"], strict=True)] == parts["ids_crc32"].tolist()
    for _, parts in pieces.groupby("sequence_id"):
        parts = parts.sort_values("offset")
        assert parts["offset"].tolist() == [0, *parts["length"].cumsum().tolist()[:-1]] and parts["length"].sum() <= 32


def test_language_model(spark, rows):
    train = collections.Counter(t for i, text in rows if i % 3 for t in [*map(lower, WORDS.findall(text or "")), None])
    total, distinct = sum(train.values()), len(train)
    docs = frame(spark, rows)
    for r in language_model.score_texts(docs, docs["doc_id"] % 3 != 0).collect():
        tokens = [*map(lower, WORDS.findall(dict(rows)[r["doc_id"]] or "")), None]
        base = sum(np.log10((train[t] + 1) / (total + distinct + 1)) for t in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(train[t] > 0 for t in tokens), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    short = language_model.ShortContexts(np.array([(97 << 16) | (98 << 8) | 99, (32 << 16) | (32 << 8) | 97]), np.array([3.0, 2.0]))
    for context in (97 << 16 | 98 << 8, 0, 32 << 8):
        assert sum(10 ** short.scores(context | np.arange(256))) == pytest.approx(1, abs=1e-5)


def test_language_model_knows_the_order_of_words(spark):
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 6))) for _ in range(60)]
    follows = {w: rnd.sample(vocabulary, 2) for w in vocabulary}  # made-up prose: two words can follow each
    texts = []
    for _ in range(300):
        words = [rnd.choice(vocabulary)]
        while len(words) < 40:
            words.append(rnd.choice(follows[words[-1]]))
        texts.append(words)
    shuffled = [rnd.sample(words, len(words)) for words in texts[:50]]
    docs = frame(spark, list(enumerate(map(" ".join, shuffled + texts))))
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, docs["doc_id"] >= 100).collect()}
    for i in range(50):
        assert got[50 + i]["base_score"] == pytest.approx(got[i]["base_score"])
        assert got[50 + i]["score"] > max(got[i]["score"], got[50 + i]["base_score"])


def test_words_with_a_common_beginning_are_spread(spark):
    docs = frame(spark, [(i, f"https://example.org/{i}") for i in range(50)])
    scored = language_model.score_texts(docs, docs["doc_id"] > 9)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(block" in plan and "hashpartitioning(substr" not in plan


def test_window_chances_add_up(spark):
    context = int.from_bytes(b"d the", "big") << 8
    learned = {context | ord("n"): 3, context | ord("m"): 1}
    counted = spark.createDataFrame([(context | b, learned.get(context | b, 0)) for b in range(256)], "code long, learned long")
    short = language_model.ShortContexts(np.array([c & 0xFFFFFF for c in learned]), np.array([3.0, 1.0]))
    chances = {r["code"] & 255: r["chance"] for r in language_model.window_chances(counted, short).collect()}
    assert sum(chances.values()) == pytest.approx(1, abs=1e-5) and chances[ord("n")] > chances[ord("m")] > chances[ord("x")] > 0


def test_classifier_learns_and_scores_odd_texts(spark):
    good = [(i, f"The house of number {i} is old. It has a roof.") for i in range(60)]
    bad = [(100 + i, f"BUY### NOW*** {i}!! CHEAP$$$ DEAL&&& {i}") for i in range(60)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad] + [(None, 1), (7, None)], "doc_id long, quality int")
    scored = quality_model.classify(frame(spark, good + bad + [(999, None), (None, "")]), labels).toPandas()
    held = scored[scored["held_out"] & scored["doc_id"].between(0, 200)]
    assert len(scored) == 122 and ((held["score"] > 0.5) == (held["doc_id"] < 100)).mean() > 0.95
    assert scored["score"].between(0, 1).all()


def test_classifier_learns_from_bounded_excerpts(spark):
    docs = [(1, "short"), (2, "0123456789" * 10), (2, "9876543210" * 10), (3, None), (4, ""), (5, "no label")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 5)] * 2, "doc_id long, quality int")
    texts, quality = quality_model.training_texts(frame(spark, docs), labels, max_chars=30)
    held = {i for i in range(1, 5) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert len(texts) == len(quality) == len({1, 2, 4} - held)
    assert all(len(t) <= 30 and any(t.decode() in (text or "") for _, text in docs) for t in texts)


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a")]).limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    assert repeated_strings.remove_repeats(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert quality_rules.apply_rules(docs).count() == 0
    assert packing.pack(docs, os.path.join(folder, "word_bpe_49k.json")).count() == 0
    assert language_model.score_texts(docs, docs["doc_id"] > 0).count() == 0


@pytest.mark.parametrize("limits", [{"max_words": 5}, {"max_length": 4}])
def test_full_word_table_still_has_every_word(limits):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        table = word_tables.WordTable(f.read(), tuple, **limits)
    encode = table.tokenizer.encode
    for words in (["a", "b", "c"], ["b", "d", "e", "f"], ["a", "b"], ["g", "h", "i", "j", "k", "l", "m"], ["a", "m"]):
        table.learn(words)
        assert {w: table[w] for w in words} == {w: tuple(encode(w, add_special_tokens=False).ids) for w in words}
        assert len(table) <= 7 and len(table.older) <= 7


def test_words_with_punctuation_behind_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        table = word_tables.WordTable(f.read(), lambda ids: tuple(ids), ends_apart=True)
    words = ["a.", "dogs'.", "it's,", "...", "é,", "e\u0301!", "x”.", "12.", "a.b.", "<|endoftext|>.", "<|endoftext|", "a!?", "Ab:;", "A'S.", "²."]
    table.learn(w.encode() for w in words)
    assert {w: table[w.encode()] for w in words} == {w: tuple(table.tokenizer.encode(w, add_special_tokens=False).ids) for w in words}


def test_window_counts_are_summed_in_small_shares():
    rng = np.random.default_rng(3)
    pieces = [np.unique(rng.integers(0, 50_000, 20_000), return_counts=True) for _ in range(20)]
    shares = list(language_model.summed(pieces))
    expected = sum((collections.Counter(dict(zip(*map(np.ndarray.tolist, piece), strict=True))) for piece in pieces), collections.Counter())
    codes, counts = map(np.concatenate, zip(*shares, strict=True))
    assert codes.tolist() == sorted(expected) and dict(zip(codes.tolist(), counts.tolist(), strict=True)) == expected
    assert max(len(share) for share, _ in shares) < len(expected) / 8


def test_plain_words_are_encoded_together():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        table = word_tables.WordTable(f.read(), list, ends_apart=True)
    # Made up for the test; the dotted capital I becomes two characters in lower case, which parts its word.
    for words in (["alpha", "Éau", "zzqx", "don't", "x1", "中文"], ["beta", "\u0130stanbul", "gamma"]):
        assert table.ends is not None
        table.learn([w.encode() for w in words])
        assert [table[w.encode()] for w in words] == [table.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
