"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  ``run`` applies
all of them to the documents table of a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.near_duplicates import near_duplicates
from storeledger.llm.packing import pack
from storeledger.llm.quality_model import keep_good, train, training_texts
from storeledger.llm.quality_rules import keep_passing
from storeledger.llm.repeated_strings import without_repeats
from storeledger.llm.texts import read_documents, work_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels table, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, train(*training_texts(read_documents(spark, sf_dir), labels)))


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of several rows with that id one stays.
    """
    kept = near_duplicates(docs).where("kept").groupBy("doc_id").agg((F.count("*") > 1).alias("repeated"))
    kept = work_table(kept.withColumnRenamed("doc_id", "kept_id"), "kept-documents")
    same_id = docs["doc_id"].eqNullSafe(kept["kept_id"])
    # Only the few rows with repeated ids are shuffled with their texts.
    repeated = docs.join(kept.where("repeated"), same_id, "left_semi").dropDuplicates(["doc_id"])
    return docs.join(kept.where("not repeated"), same_id, "left_semi").unionByName(repeated)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without strings of 100 bytes that occur earlier."""
    return without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences, one row for each piece."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_breakers),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
