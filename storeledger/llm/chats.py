"""Chat training texts rebuilt from event logs, with a loss mask over what the assistant says."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
NEWLINE_IN_ROLE = "<|nl|>"


def escape(text: Column) -> Column:
    """Make sure that a text holds no control string: ``<|`` gets a backslash inside, runs of them one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def rebuild_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into the final messages of each conversation.

    ``events`` has ``conv_id``, ``seq`` (order within the conversation),
    ``message`` (which message an event concerns), ``kind``, ``role`` and
    ``text``.  Kinds: ``message`` starts a message, ``delta`` appends to it,
    ``edit`` replaces what it says so far, and ``regenerate`` starts it anew
    and drops the messages that followed it until then.  A null text is empty,
    and a null kind counts as ``delta``.

    Returns ``conv_id``, ``position`` (order of the messages), ``role`` and
    ``text``.  Events that repeat a ``seq`` are ordered by kind, text and role.
    """
    event = F.struct(
        "seq",
        F.coalesce("kind", F.lit("delta")).alias("kind"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("role", F.lit("")).alias("role"),
    )
    messages = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(event)).alias("log"),
        F.min("seq").alias("begun"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("regenerated"),
    )
    # The text is what was said from the last event on that is no delta.
    resets = F.filter(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i + 1)), lambda i: i.isNotNull())
    last_reset = F.coalesce(F.array_max(resets), F.lit(1))
    said = F.slice("log", last_reset, F.size("log"))
    earlier = Window.partitionBy("conv_id").orderBy("begun", "message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        messages.withColumn("dropped", F.coalesce(F.max("regenerated").over(earlier) > F.col("begun"), F.lit(False)))
        .where(~F.col("dropped"))
        .select(
            "conv_id",
            F.struct("begun", "message").alias("position"),
            F.get("log", F.lit(0))["role"].alias("role"),
            F.array_join(F.transform(said, lambda e: e["text"]), "").alias("text"),
        )
    )


def render(messages: DataFrame) -> DataFrame:
    """Render each conversation as segments with a loss flag.

    Returns ``conv_id`` and ``segments``, an array of (text, loss); joined, the
    segments are the training text.  Only what the assistant says carries loss.
    Control strings inside texts and roles are escaped, see :func:`escape`.
    """
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(NEWLINE_IN_ROLE)), F.lit("\n"))
    turn = F.array(
        F.struct(head.alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", turn.alias("turn")))).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments"))


def format_events(events: DataFrame) -> DataFrame:
    """Event log to training texts: one row of loss-marked segments for each conversation."""
    return render(rebuild_messages(events))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse training texts again and digest what they say, to compare with the source.

    Turns come from the joined text, split at its control strings; the loss
    text is what the loss-marked segments hold.
    """
    whole = formatted.select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"))
    turns = F.slice(F.split("text", r"<\|im_start\|>"), F.lit(2), F.length("text"))

    def source(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(END))
        return F.concat(unescape(F.replace(role, F.lit(NEWLINE_IN_ROLE), F.lit("\n"))), F.lit("\n"), unescape(text), F.lit("\n"))

    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return whole.select("conv_id", F.transform(turns, source).alias("turns"), loss.alias("loss_text"), F.length("text").alias("formatted_chars")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
