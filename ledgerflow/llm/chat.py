"""Format conversations for training on the assistant's replies.

Every assistant turn becomes its own example: all turns before it are
context, and only that reply is trainable.  The turns of a conversation are
formatted once; its examples are prefixes of that transcript.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"

#: Strings that models read as commands: this template's own markers and those in common use.
#: Each starts with < or [; the pattern matches what follows.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape` exactly."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its ``transcript`` and, per turn, whether it is ``trainable``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are ordered by ``turn``, nulls first, then role and text.  Null
    roles and texts are empty, repeated rows are repeated turns, and rows
    without ``conv_id`` form one conversation.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.transform(
        "turns", lambda t: F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    )
    return ordered.select(
        "conv_id",
        F.array_join(pieces, "").alias("transcript"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("trainable"),
    )


def _pieces(transcript: Column) -> Column:
    return F.filter(F.split(transcript, r"<\|end\|>"), lambda piece: piece != "")


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``reply_turn``, ``context`` and ``reply``.

    The training text is ``context + reply``; the loss covers ``reply`` only.
    """
    pieces = F.transform(_pieces(F.col("transcript")), lambda piece, at: F.struct(at.alias("at"), piece.alias("piece")))
    replies = F.filter(pieces, lambda turn: F.get("trainable", turn["at"]))
    rows = formatted.select("conv_id", "transcript", F.explode(replies).alias("turn"))
    before = F.call_function("substring_index", F.col("transcript"), F.lit(END), F.col("turn.at"))
    return rows.select(
        "conv_id",
        F.col("turn.at").alias("reply_turn"),
        F.concat(
            before, F.when(F.col("turn.at") > 0, END).otherwise(""), F.substring_index("turn.piece", TEXT, 1), F.lit(TEXT)
        ).alias("context"),
        F.substring_index("turn.piece", TEXT, -1).alias("reply"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover from the formatted text what each conversation said and what is trained on, as digests.

    ``turns_sha256`` covers every role and text, each followed by a newline;
    ``loss_sha256`` the replies of all training examples, in the order in
    which their contexts grow.
    """
    text_of = lambda piece: unescape(F.substring_index(piece, TEXT, -1))
    role_of = lambda piece: unescape(F.substring(F.substring_index(piece, TEXT, 1), len(ROLE) + 1, 2**31 - 1))
    said = F.transform(
        _pieces(F.col("transcript")), lambda piece: F.concat(role_of(piece), F.lit("\n"), text_of(piece), F.lit("\n"))
    )
    # Ids in a struct also match when they are null.
    conversations = formatted.select(
        F.struct("conv_id").alias("id"),
        F.size(_pieces(F.col("transcript"))).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("transcript").cast("long").alias("formatted_chars"),
    )
    example = F.struct(F.char_length("context").alias("loss_start"), "reply")
    replies = training_examples(formatted).groupBy(F.struct("conv_id").alias("id")).agg(
        F.sort_array(F.collect_list(example)).alias("examples")
    )
    trained = replies.select(
        "id",
        F.size("examples").cast("long").alias("n_examples"),
        F.array_join(F.transform("examples", lambda each: unescape(each["reply"])), "").alias("trained"),
    )
    loss = F.coalesce("trained", F.lit(""))
    return conversations.join(trained, "id", "left").select(
        "id.conv_id",
        "n_turns",
        "turns_sha256",
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        F.coalesce("n_examples", F.lit(0).cast("long")).alias("n_examples"),
    )
