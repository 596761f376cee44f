"""Chat formatting: every assistant turn becomes a training example of its own.

An example holds all turns up to one assistant reply, and only that reply is
trained on: ``loss_start`` and ``loss_chars`` give its place in the formatted
text, in code points.  Turns after the last assistant reply form one more example
with nothing to train on, so no turn is lost.

The template is ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts a
``<``, any backslashes and a ``|`` in a row get one more backslash, so a text can
never hold a control string and reading back gives exactly what went in.

Defined results: null roles and texts count as empty; turns are ordered by turn
number (null first), then role and text; repeated rows are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def reply_examples(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per assistant turn: ``example`` (from 0), ``formatted``, ``loss_start``, ``loss_chars``, ``is_last``."""
    part = lambda c: escape(F.coalesce(F.col(c), F.lit("")))
    one = turns.select(F.col(id_col), F.struct("turn", part("role").alias("role"), part("text").alias("text")).alias("t"))
    talks = one.groupBy(id_col).agg(F.array_sort(F.collect_list("t")).alias("turns"))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == "assistant")
    ends = F.array_union(replies, F.array(F.size("turns")))
    rows = talks.select(id_col, "turns", F.posexplode(ends).alias("example", "n"))
    before = F.concat_ws("", F.transform(F.slice("turns", 1, F.col("n") - 1), _formatted))
    reply = F.element_at("turns", F.col("n"))
    trained = reply["role"] == "assistant"
    opening = F.concat(before, F.lit(TURN), reply["role"], F.lit(TEXT))
    return rows.select(
        id_col,
        "example",
        F.concat(opening, reply["text"], F.lit(END)).alias("formatted"),
        F.when(trained, F.length(opening)).otherwise(0).cast("long").alias("loss_start"),
        F.when(trained, F.length(reply["text"])).otherwise(0).cast("long").alias("loss_chars"),
        (F.col("n") == F.size("turns")).alias("is_last"),
    )


def _formatted(turn: Column) -> Column:
    return F.concat(F.lit(TURN), turn["role"], F.lit(TEXT), turn["text"], F.lit(END))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(
        F.slice(pieces, 2, F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def trained_text(formatted: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return unescape(F.substring(formatted, (loss_start + 1).cast("int"), loss_chars.cast("int")))


def conversation_digests(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples hold when read back: turns, trained text and sizes."""
    trained = F.struct("example", trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_chars")).alias("text"))
    turns = read_turns(F.col("formatted"))
    listing = F.concat_ws("", F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    per = examples.groupBy(id_col).agg(
        F.max(F.when(F.col("is_last"), F.size(turns))).cast("long").alias("n_turns"),
        F.max(F.when(F.col("is_last"), F.sha2(listing, 256))).alias("turns_sha256"),
        F.concat_ws("", F.transform(F.array_sort(F.collect_list(trained)), lambda t: t["text"])).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    return per.select(
        id_col,
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
