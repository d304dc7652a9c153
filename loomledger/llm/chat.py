"""Chat formatting: conversations become one training string with a loss mask.

Turns of a conversation are collected as structs and sorted; adjacent turns
of one role are merged into one message. The template is

    <|start|>ROLE<|message|>TEXT<|next|>TEXT<|end|>

with ``<|next|>`` between the merged texts. Control strings begin with
``<|``, so a text's own ``<|`` gets a backslash inside (``<\\|``) and one
that already has backslashes there gets one more; everything else stays as
it is and :func:`unescape` restores the text exactly. Only Spark expressions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """The text without any control string, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _parts(text: Column, mark: str, limit: int = -1) -> Column:
    return F.split(text, mark.replace("|", r"\|"), limit)


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. ``loss_spans`` holds the start and length, in code points, of
    each text of ``loss_role`` within ``formatted``. NULL roles and texts
    count as empty. Turns come in ``turn`` order, NULL first; equal turn
    numbers are ordered by role, then text, and repeated rows are all kept.
    Rows with a NULL ``conv_id`` form one conversation.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    starts = sorted_turns.withColumn("starts", F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))

    def message(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        texts = F.transform(F.slice("turns", start + 1, end - start), lambda t: t["text"])
        role = F.get("turns", start)["role"]
        head = F.concat(F.lit(START), escape(role), F.lit(MESSAGE))
        return F.struct((role == loss_role).alias("loss"), head.alias("head"), texts.alias("texts"))

    messages = starts.select("conv_id", F.transform("starts", message).alias("messages"))
    # Every text with what stands before it, so that positions are running sums of lengths.
    pieces = messages.select("conv_id", F.flatten(F.transform("messages", lambda m: F.transform(
        m["texts"], lambda text, i: F.struct(
            m["loss"].alias("loss"), F.when(i == 0, m["head"]).otherwise(NEXT).alias("before"), text.alias("text"),
            F.when(i == F.size(m["texts"]) - 1, END).otherwise("").alias("after"))))).alias("pieces"))
    none = F.array().cast("array<struct<start:long,length:long>>")

    def place(done: Column, p: Column) -> Column:
        start, length = done["at"] + F.length(p["before"]), F.length(p["text"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct((start + length + F.length(p["after"])).alias("at"),
                        F.when(p["loss"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("pieces", F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), place,
                    lambda done: done["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text) structs, unescaped."""
    blocks = _parts(formatted, END)

    def turns(block: Column) -> Column:
        halves = _parts(F.substr(block, F.lit(len(START) + 1)), MESSAGE, 2)
        return F.transform(_parts(F.get(halves, F.lit(1)), NEXT),
                           lambda text: F.struct(unescape(F.get(halves, F.lit(0))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of each conversation's turns and loss text, read back from the formatted string."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss_text"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
