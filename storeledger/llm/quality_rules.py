"""Heuristic quality rules over whole texts, evaluated by Spark's own functions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.texts import SPACES, read_documents

BLANKS = SPACES.decode()
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, Spanish, French and German, as running text writes them.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he his but at are this have from or an "
    "de la que el en los del se las por un para con no una su al lo como "
    "le les des et est une dans qui pour pas sur au avec ce il "
    "der die und das den von zu mit sich des auf ist im dem nicht ein eine als auch es"
).split()

# A document passes a rule when its measure lies between the two bounds (None: open).
RULES = [
    # measure, least, most
    ("mean word length", 2.0, 20.0),
    ("symbols per word", None, 0.25),
    ("stop-word share", 0.02, None),
    ("repeated-line share", None, 0.5),
    ("characters per line", 3.0, None),
]


def measure(docs: DataFrame) -> DataFrame:
    """The counts that the rules are made of, beside each whole row as ``document``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spaced = F.translate(text, BLANKS, " " * len(BLANKS))
    split = docs.select(
        F.struct("*").alias("document"),
        F.length(text).alias("n_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.array_remove(F.split(spaced, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
    )

    # Windows of three words by fingerprint, sorted so that equal ones are neighbours.
    n_words = F.size("words")
    windows = F.transform(
        F.slice("words", F.lit(1), F.greatest(n_words - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("name"), i.alias("at")),
    )
    counted = split.select(
        "*",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("words", lambda word: word.isin(STOP_WORDS))).alias("n_stop_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
    )

    def has_twin(window: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("windows", i - 1)["name"])
        return F.coalesce(before == window["name"], F.lit(False)) | F.coalesce(F.get("windows", i + 1)["name"] == window["name"], F.lit(False))

    repeated = counted.withColumn("places", F.sort_array(F.transform(F.filter("windows", has_twin), lambda window: window["at"])))
    # Each repeated window adds the words that the one before it does not cover.
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last")),
        lambda sofar, at: F.struct((sofar["words"] + F.least(F.lit(3), at - sofar["last"])).alias("words"), at.alias("last")),
        lambda sofar: sofar["words"],
    )
    return repeated.select(
        "document",
        n_words.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        covered.alias("n_repeat_words"),
        "n_stop_words",
        F.size("lines").alias("n_lines"),
        "n_chars",
    )


def passes(rules: list[tuple[str, float | None, float | None]]) -> Column:
    """Compile a threshold table into one condition over the measured counts."""
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    measures = {
        "mean word length": F.col("word_chars") / words,
        "symbols per word": F.col("n_symbols") / words,
        "stop-word share": F.col("n_stop_words") / words,
        "repeated-line share": F.col("n_dup_lines") / lines,
        "characters per line": F.col("n_chars") / lines,
    }
    bounds = [measures[name] >= least for name, least, _ in rules if least is not None]
    bounds += [measures[name] <= most for name, _, most in rules if most is not None]
    return reduce(and_, bounds, F.lit(True))


def fails() -> Column:
    """Whether a text is too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def apply_rules(docs: DataFrame, rules: list[tuple[str, float | None, float | None]] | None = None) -> DataFrame:
    """Measure every document and decide whether it is kept.

    A text of fewer than 50 words, or with more than half of its words in
    repeated three-word windows, fails outright; the others are kept when they
    pass every rule of the threshold table.  Null and empty texts have no words
    and fail.  Each row is judged on its own, repeated rows alike.
    """
    return measure(docs).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails().alias("base_failed"),
        (~fails() & passes(RULES if rules is None else rules)).alias("kept"),
        "n_stop_words",
        "n_lines",
    )


def keep_passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`apply_rules` keeps."""
    # A filter would be pushed below the measures and compute them again for every use.
    kept = F.when(~fails() & passes(RULES), F.array("document"))
    return measure(docs).select(F.explode(kept).alias("document")).select("document.*")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return apply_rules(read_documents(spark, tables_dir))
