"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or ""), None) for i, t in rows], SCHEMA).repartition(3)


def test_one_row_of_each_group_stays(spark):
    rnd = random.Random(5)
    first, second = ([f"w{rnd.randrange(10**6)}" for _ in range(200)] for _ in range(2))
    near = " ".join([*first[:199], "changed"])
    rows = [(4, " ".join(first)), (4, " ".join(first)), (9, near), (9, near), (5, " ".join(second)), (6, None), (7, ""), (7, ""), (None, "alone")]
    docs = frame(spark, rows)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.schema == docs.schema
    assert sorted((r["doc_id"] or -1, r["text"]) for r in left.collect()) == sorted(
        [(4, rows[0][1]), (5, rows[4][1]), (6, None), (7, ""), (-1, "alone")], key=lambda r: r[0]
    )


def test_passages_are_cut_and_documents_packed(spark):
    rnd = random.Random(6)
    passage = " ".join(f"w{rnd.randrange(10**6)}" for _ in range(60))
    docs = frame(spark, [(1, f"one {passage} end"), (2, f"two {passage} stop"), (3, "clean"), (4, None)])
    cut = corpus_pipeline.cut_repeated_strings(spark, docs, "")
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert cut.schema.names == docs.schema.names
    assert texts[1] == f"one {passage} end" and texts[3] == "clean" and len(texts[2]) < 20
    packed = corpus_pipeline.pack_sequences(spark, cut, "").toPandas()
    assert set(packed["doc_id"]) == {1, 2, 3, 4} and packed["sequence_id"].nunique() == 1


def test_stages_take_empty_tables(spark):
    docs = frame(spark, [(1, "a")]).limit(0)
    for stage in (corpus_pipeline.drop_rule_breakers, corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_strings):
        assert stage(spark, docs, "").count() == 0
