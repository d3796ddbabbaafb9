"""Render conversations as one training text each, readable back without loss.

Grammar of a formatted conversation::

    conversation = { turn }
    turn         = "[INST] " role " [/INST]" text "</s>"

A role or text may itself hold one of the control strings ``<s>``, ``</s>``,
``[INST]`` and ``[/INST]``.  Such a turn is rendered with a backslash after the
first character of each control string (``<\\/s>``), so that real ones only stand
between texts; all others are rendered as they are.  Every rendered turn is read
back with the grammar and has to come back identical.  Reading removes one such backslash, so a text that already
looks escaped gains one more and also returns unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED_CONTROL = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_CONTROL, "$1$2$3")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def _text_start(turn: Column) -> Column:
    """Characters of a rendered turn before its text."""
    return F.locate(CLOSE, turn) + len(CLOSE) - 1


def _read_turn(turn: Column) -> Column:
    """The role and text of one rendered turn without its end mark."""
    start = _text_start(turn)
    return F.struct(
        unescape(F.substring(turn, F.lit(len(OPEN) + 1), start - len(OPEN) - len(CLOSE))).alias("role"),
        unescape(F.substring(turn, start + 1, F.length(turn))).alias("text"))


def _turn_texts(formatted: Column) -> Column:
    pieces = F.split(formatted, END, -1)
    return F.slice(pieces, F.lit(1), F.size(pieces) - 1)


def read_conversation(formatted: Column) -> Column:
    """Parse a formatted conversation into its turns: array of (role, text)."""
    return F.transform(_turn_texts(formatted), _read_turn)


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``.

    ``loss_spans`` marks the texts of ``trained_role``, the only ones a model is
    trained on: ``start`` and ``length`` in characters of ``formatted``, ``turn``
    and ``offset`` the same place within a turn.  A NULL role or text counts as
    empty.  Turns are ordered by ``turn`` (NULL first), ties by role and text;
    repeated rows are repeated turns.  Rows with a NULL ``conv_id`` form one
    conversation.  Other columns are ignored.
    """
    turns = conversations.select(
        "conv_id", "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"))
    plain, escaped = _render(F.col("role"), F.col("text")), _render(escape(F.col("role")), escape(F.col("text")))
    conflicting = F.col("role").rlike(CONTROL) | F.col("text").rlike(CONTROL)
    source = F.array(F.struct("role", "text"))
    rendered = turns.select(
        "conv_id", "turn", "role", "text",
        F.when(~conflicting & (read_conversation(plain) == source), plain)
        .when(read_conversation(escaped) == source, escaped)
        .otherwise(F.raise_error(F.lit("a turn does not read back from its rendered form"))).alias("rendered"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.length("rendered")
    placed = rendered.select(
        "conv_id", "rendered",
        F.row_number().over(order).alias("at"),
        (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size).alias("before"),
        (F.col("role") == trained_role).alias("trained"))
    offset = _text_start(F.col("rendered"))
    span = F.struct(
        "at", (F.col("before") + offset).alias("start"),
        (F.length("rendered") - offset - len(END)).cast("long").alias("length"), offset.cast("long").alias("offset"))
    grouped = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("at", "rendered"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias("spans"))
    return grouped.select(
        "conv_id",
        F.array_join(F.col("turns.rendered"), "").alias("formatted"),
        F.transform("spans", lambda s: F.struct(
            (s["at"] - 1).alias("turn"), s["start"].alias("start"), s["length"].alias("length"),
            s["offset"].alias("offset"))).alias("loss_spans"))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, as sizes and digests per ``conv_id``."""
    turns = F.col("turns")
    back = formatted.select("conv_id", "formatted", "loss_spans", _turn_texts(F.col("formatted")).alias("turns"))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.get(turns, s["turn"]), (s["offset"] + 1).cast("int"), s["length"].cast("int")))), "")
    read = back.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"),
        F.array_join(F.transform(F.transform(turns, _read_turn), lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("all_text"),
        loss.alias("loss_text"), F.length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", "n_turns", F.sha2("all_text", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
