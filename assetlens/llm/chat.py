r"""Format conversations for training, with a loss mask over the assistant's words.

Turns are collected per conversation and sorted; neighbours of one role share a
block. The layout is::

    <|im_start|>role
    text<|im_sep|>next text of the same role<|im_end|>

``<|`` inside a text or role becomes ``<\|`` and a backslash is doubled, so no text
can pose as a control string and reading restores it exactly. A line break in a
role becomes ``<\n`` with a literal n.

NULL texts and roles are empty. Rows with equal turn numbers follow each other by
role and text, NULL turns come first, and repeated rows are turns of their own.
Rows with a NULL conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """(conv_id, formatted, loss_spans): one row per conversation.

    ``loss_spans`` lists start and length, in characters of ``formatted``, of each
    text to learn from.
    """
    role = F.replace(escape(F.coalesce(role_col, F.lit(""))), F.lit("\n"), F.lit("<\\n"))
    collected = turns.groupBy(F.col(id_col).alias("conv_id")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col(turn_col).alias("turn"), role.alias("role"), escape(F.coalesce(text_col, F.lit(""))).alias("text")
                )
            )
        ).alias("turns")
    )

    def piece(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        opening = F.concat(F.lit(START), turn["role"], F.lit("\n"))
        return F.struct(
            F.when(before == turn["role"], F.lit(SEPARATOR)).otherwise(opening).alias("head"),
            turn["text"].alias("text"),
            F.when(after == turn["role"], F.lit("")).otherwise(F.lit(END)).alias("tail"),
            (turn["role"] == LEARNED_ROLE).alias("learned"),
        )

    pieces = collected.select("conv_id", F.transform("turns", piece).alias("pieces"))
    spans = """aggregate(pieces, struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as spans),
        (a, p) -> struct(
            a.at + length(p.head) + length(p.text) + length(p.tail) as at,
            if(p.learned, concat(a.spans, array(struct(a.at + length(p.head) as start, length(p.text) as length))), a.spans) as spans),
        a -> a.spans)"""
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], p["tail"])), "").alias("formatted"),
        F.expr(spans).alias("loss_spans"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Recover (conv_id, turns, loss_texts, formatted) from formatted conversations."""
    blocks = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda b: b != "")

    def texts(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        name = unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))
        return F.transform(
            F.split(body, r"<\|im_sep\|>"), lambda t: F.struct(name.alias("role"), unescape(t).alias("text"))
        )

    learned = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    )
    return chats.select(
        "conv_id", F.flatten(F.transform(blocks, texts)).alias("turns"), learned.alias("loss_texts"), "formatted"
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """One row of sizes and checksums per formatted conversation, taken from what reading it gives back."""
    turn_text = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return read_chats(chats).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_text, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
