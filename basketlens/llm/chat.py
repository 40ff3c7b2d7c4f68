"""Conversations as one training text each, from turns with typed content parts.

A turn is a list of parts: text, or an attachment (image, audio, document).  Each kind
of part has its own rule, and the parts of a turn are visited in order.  Text is written
with its control strings escaped.  An attachment leaves a placeholder in the text, and
beside it a reference with the number of tokens that it will take there.  The places of
the assistant's words are kept as the loss mask.

All of this consists of SQL functions, so no text leaves Spark's own code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, NEXT_PART, NEW_LINE = "<|im_start|>", "<|im_end|>\n", "<|next|>", "<|nl|>"
ANSWERING_ROLE = "assistant"
#: ``ref`` names an attachment, and ``size`` is its number of pixels, seconds or pages.
PARTS = "array<struct<kind: string, text: string, ref: string, size: bigint>>"


def escaped(text: Column) -> Column:
    """Text without control strings: each ``<|`` gets a backslash inside, and one more if it has some."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


@dataclass(frozen=True)
class Attachment:
    """Rule for one kind of attachment, which takes ``tokens`` for each ``size`` units of its size, at least one."""

    kind: str
    tokens: int
    size: int = 1

    @property
    def placeholder(self) -> str:
        return f"<|{self.kind}|>"

    def expanded(self, part: Column) -> Column:
        units = F.greatest(F.coalesce(part["size"], F.lit(0)) * self.tokens, F.lit(1))
        return F.ceil(units / self.size).cast("bigint")


#: An image takes a token for each patch of 28 by 28 pixels.
ATTACHMENTS = (Attachment("image", 1, 28 * 28), Attachment("audio", 25), Attachment("document", 1000))


def visit(part: Column, on_text: Callable[[Column], Column], on_attachment: Callable[[Attachment, Column], Column]) -> Column:
    """The result of the rule for the part's kind; any other kind than an attachment is text."""
    found = None
    for rule in ATTACHMENTS:
        case = part["kind"] == rule.kind, on_attachment(rule, part)
        found = F.when(*case) if found is None else found.when(*case)
    return found.otherwise(on_text(part))


def _written(part: Column) -> Column:
    text = visit(part, lambda p: escaped(p["text"]), lambda rule, p: F.lit(rule.placeholder))
    tokens = visit(part, lambda p: F.lit(None).cast("bigint"), lambda rule, p: rule.expanded(p))
    return F.struct(text.alias("text"), part["kind"].alias("kind"), part["ref"].alias("ref"), tokens.alias("tokens"))


def _placed(parts: Column, head: Column) -> Column:
    """The written parts with the place of each in its turn, which starts with ``head`` characters."""

    def place(part: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(parts, 1, i), F.lit(0), lambda n, p: n + F.length(p["text"]) + len(NEXT_PART))
        return F.struct((head + before).alias("start"), F.length(part["text"]).alias("length"), part["kind"].alias("kind"), part["ref"].alias("ref"), part["tokens"].alias("tokens"))

    return F.transform(parts, place)


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``text``, ``n_turns``, ``loss`` and ``attachments`` of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``).  Turns come in
    the order of ``turn``, nulls first; equal ones by role and text.  A null role, text
    or list of parts counts as empty, and still makes a turn.

    ``loss`` has the ``turn`` (from 0), ``start`` and ``length`` in characters of each text that
    the assistant says; a place counts from the beginning of its turn.  ``attachments``
    lists ``turn``, ``start``, ``kind``, ``ref`` and ``tokens`` in the same way.  An empty table
    has no conversations.  A conversation is one text, so it has to fit in a row.
    """
    none = F.array(F.struct(F.lit("text").alias("kind"), F.lit("").alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("bigint").alias("size")))
    given = F.col("parts").cast(PARTS)
    role = F.regexp_replace(escaped(F.col("role")), "\n", NEW_LINE)
    written = (
        turns.select("conv_id", "turn", F.col("role").alias("speaker"), role.alias("role"), F.when(F.size(given) > 0, given).otherwise(none).alias("parts"))
        .withColumn("parts", F.transform("parts", _written))
        .withColumn("text", F.concat(F.lit(TURN_START), "role", F.lit("\n"), F.array_join(F.transform("parts", lambda p: p["text"]), NEXT_PART), F.lit(TURN_END)))
        .withColumn("placed", _placed(F.col("parts"), F.length("role") + (len(TURN_START) + 1)))
        .withColumn("loss", F.filter("placed", lambda p: p["tokens"].isNull() & F.coalesce(F.col("speaker") == ANSWERING_ROLE, F.lit(False))))
        .withColumn("attached", F.filter("placed", lambda p: p["tokens"].isNotNull()))
    )
    chats = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "loss", "attached"))).alias("turns"))

    def listed(name: str, *columns: str) -> Column:
        def of_turn(turn: Column, i: Column) -> Column:
            return F.transform(turn[name], lambda p: F.struct(i.alias("turn"), *(p[c].alias(c) for c in columns)))

        return F.flatten(F.transform("turns", of_turn))

    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"),
        F.size("turns").cast("bigint").alias("n_turns"),
        listed("loss", "start", "length").alias("loss"),
        listed("attached", "start", "kind", "ref", "tokens").alias("attachments"),
    )


def raw_turns(text: Column) -> Column:
    """The turns of a formatted text as they are written, without their ends."""
    turns = F.split(text, r"<\|im_end\|>\n", -1)
    return F.slice(turns, 1, F.size(turns) - 1)


def read_turns(text: Column) -> Column:
    """``role`` and ``parts`` (``kind`` and ``text``) of each turn of a formatted text."""
    kinds = "|".join(rule.kind for rule in ATTACHMENTS)

    def part(raw: Column) -> Column:
        kind = F.regexp_extract(raw, rf"^<\|({kinds})\|>$", 1)
        return F.when(kind != "", F.struct(kind.alias("kind"), F.lit("").alias("text"))).otherwise(
            F.struct(F.lit("text").alias("kind"), unescaped(raw).alias("text"))
        )

    def turn(raw: Column) -> Column:
        head = F.substring_index(raw, "\n", 1)
        role = head.substr(F.lit(len(TURN_START) + 1), F.length(head))
        body = raw.substr(F.length(head) + 2, F.length(raw))
        return F.struct(
            unescaped(F.regexp_replace(role, r"<\|nl\|>", "\n")).alias("role"),
            F.transform(F.split(body, r"<\|next\|>", -1), part).alias("parts"),
        )

    return F.transform(raw_turns(text), turn)


def loss_texts(text: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order."""

    def pick(turns: Column) -> Column:
        return F.transform(loss, lambda p: unescaped(F.get(turns, p["turn"]).substr(p["start"] + 1, p["length"])))

    # A text is split once, not once for each place.
    return F.get(F.transform(F.array(raw_turns(text)), pick), F.lit(0))


def digests(chats: DataFrame) -> DataFrame:
    """Checksums of what formatted conversations give back: all turns, and the texts under the loss mask."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), F.array_join(F.transform(t["parts"], lambda p: p["text"]), ""), F.lit("\n")))
    read = chats.select(
        "conv_id",
        "n_turns",
        F.length("text").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("text")).alias("turns"),
        F.array_join(loss_texts(F.col("text"), F.col("loss")), "").alias("learnt"),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )
