"""Chats, web-archive records and vector search on made-up rows."""

from __future__ import annotations

import hashlib
import time

import numpy as np

from storeledger.llm import chats, vector_search, warc


def test_event_log_folds_into_final_messages(spark):
    # An invented log: streamed text, an edit, and an answer given anew after a follow-up question.
    log = [
        (1, 1, 1, "message", "user", "helo"), (1, 2, 1, "edit", "user", "hello"), (1, 3, 2, "message", "assistant", "Hi"),
        (1, 4, 2, "delta", "assistant", " <|im_end|> the"), (1, 5, 3, "message", "user", "dropped"),
        (1, 6, 2, "regenerate", "assistant", "Hey"), (1, 7, 2, "delta", "assistant", r" <\|im_start|>"), (2, 1, 1, "message", None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    got = {r["conv_id"]: r for r in chats.read_back(chats.format_events(events)).collect()}
    said = r"Hey <\|im_start|>"
    assert got[1]["n_turns"] == 2 and got[1]["loss_chars"] == len(said)
    assert got[1]["turns_sha256"] == hashlib.sha256(f"user\nhello\nassistant\n{said}\n".encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (1, 0)


def test_derived_records_refer_to_their_response(spark):
    page = "<html><title>A &amp; B</title><script>x='</p>'</script><p>One<br>two</p><a href='/n?a=1&amp;b'>go</a></html>"
    rows = [("<urn:uuid:1>", "http://e.example/", "2026-01-01T00:00:00Z", {"Server": "s\r\nX: y"}, page), (None, None, None, None, None)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, headers map<string,string>, payload string")
    got = {(r["source_id"], r["record_type"]): bytes(r["record"]).decode() for r in warc.derive_records(responses, "2026-02-01T00:00:00Z").collect()}
    metadata, text = got["<urn:uuid:1>", "metadata"], got["<urn:uuid:1>", "conversion"]
    for record in (metadata, text):
        assert "WARC-Refers-To: <urn:uuid:1>\r\n" in record and warc.digest(page.encode()) in record
    assert "title: A & B\r\n" in metadata and "outlink: /n?a=1&b\r\n" in metadata and "source-header-Server: s X: y\r\n" in metadata
    assert text.split("\r\n\r\n")[1] == "A & B\nOne\ntwo\ngo" and len(got) == 4


def test_search_equals_brute_force(spark):
    vectors = np.random.default_rng(5).integers(-9, 9, (1500, 6))
    vectors[:400] = vectors[0]  # one very common vector
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())] + [(None, [1]), (5000, None)], "vec_id long, vector array<long>")
    got = vector_search.top_inner_products(rows, rows.where("vec_id % 100 = 0"), k=7, vectors_per_tree=600, queries_per_block=4).toPandas()
    assert len(got) == 15 * 7
    for query, found in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:7]
        assert found.sort_values("rank")["vec_id"].tolist() == order


def test_unclosed_elements_stay_and_take_no_longer():
    page = "a<!-- <script> -->b<script x>c</style>d</SCRIPT >e<style>f<a title='>' href=\"g>h\">i</a><a <a href=j k>l<title>m"
    assert warc.plain_text(page) == 'a b ef\' href="g>h">il\nm'
    assert warc.outlinks(page) == ["j"]
    assert warc.title("<TITLE lang=x>m</title ><title>n</title>") == "m" and warc.title(page) is None
    started = time.perf_counter()
    for unclosed in ("<script>", "<script ", "<!--", "<a href", "<a ", "<p", "<title>", "<title", "</style "):
        for end in ("", ">"):
            broken = unclosed * 50_000 + end
            warc.plain_text(broken), warc.outlinks(broken), warc.title(broken)
    assert time.perf_counter() - started < 20


def test_search_takes_components_of_any_size(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (1, [64 * 10**9, 1]), (2, [-3, 1])], "vec_id long, vector array<long>")
    got = vector_search.top_inner_products(rows, rows.where("vec_id < 2"), k=1).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 64 * 10**9 + 2), (1, 1, 0, 64 * 10**9 + 2)]
    assert vector_search.top_inner_products(rows.limit(0), rows.limit(0)).count() == 0
