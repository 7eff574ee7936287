"""Chat formatting: fold an event log into messages and render conversations.

An event is one row of ``(conv_id, turn, copy, seq, kind, role, text)``.
Events of one message share ``(conv_id, turn, copy)`` and apply in ``seq``
order.  ``delta`` appends its text; every other kind (``message``, ``edit``,
``regenerate``) replaces what the message held so far.

A conversation renders as one string, one segment per message::

    <turn>ROLE
    TEXT</turn>

Inside roles and texts a backslash becomes ``\\b`` and ``<`` becomes ``\\l``
(in roles also a line break ``\\n``), so no text can forge a mark and every
text can be restored exactly.  Everything is built from Spark's own functions.

Edge cases: a null text or role counts as empty, a null ``turn`` sorts last,
rows repeated in the source are separate messages, a null ``conv_id`` is a
conversation of its own, and an empty log gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN = "<turn>"
CLOSE = "</turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Replace the characters that marks are made of."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Read a table with one finished message per row as an event log."""
    same_turn = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return conversations.select("conv_id", "turn", "role", "text").select(
        "conv_id", "turn", F.row_number().over(same_turn).alias("copy"),
        F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text",
    )


def fold_messages(events: DataFrame) -> DataFrame:
    """One row per message with its final role and text.

    Messages fold before conversations are assembled, so a long stream of
    deltas shrinks to one text first and a busy conversation spreads over
    many tasks.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text")))
    folded = events.groupBy("conv_id", "turn", "copy").agg(log.alias("log"))
    restart = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] == "delta", -1).otherwise(i)))
    kept = F.slice("log", F.greatest(restart, F.lit(0)) + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return folded.select(
        "conv_id", "turn", "copy",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: F.coalesce(e["text"], F.lit(""))), "").alias("text"),
    )


def format_conversations(events: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Render each conversation with its loss mask.

    Returns ``conv_id``, ``formatted`` and ``loss_mask``: for every segment, in
    order, the ``start`` (counted in characters from the segment's own start)
    and ``length`` of the text a model learns from; the length is 0 where the
    segment is only context.
    """
    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    body = escape(F.col("text"))
    segments = fold_messages(events).select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("undated"), "turn", "copy",
            F.concat(head, body, F.lit(CLOSE)).alias("segment"),
            F.struct(
                F.length(head).alias("start"),
                F.when(F.col("role") == learned_role, F.length(body)).otherwise(0).alias("length"),
            ).alias("loss"),
        ).alias("part"),
    )
    ordered = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return ordered.select(
        "conv_id",
        F.array_join(F.col("parts.segment"), "").alias("formatted"),
        F.col("parts.loss").alias("loss_mask"),
    )


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations back into messages.

    Adds ``turns`` (role and text of every message) and ``learned`` (the texts
    under the loss mask), both unescaped.
    """
    segments = F.slice(F.split("formatted", OPEN), 2, F.length("formatted"))
    split = formatted.withColumn("segments", segments)

    def message(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        text = F.substring(segment, F.length(role) + 2, F.length(segment) - F.length(role) - 1 - len(CLOSE))
        return F.struct(
            unescape(F.replace(role, F.lit("\\n"), F.lit("\n"))).alias("role"),
            unescape(text).alias("text"),
        )

    masked = F.zip_with(
        "segments", "loss_mask",
        lambda s, m: unescape(F.substring(s, m["start"] + 1 - len(OPEN), m["length"])),
    )
    return split.select(
        *formatted.columns,
        F.transform("segments", message).alias("turns"),
        masked.alias("learned"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of rendered conversations, taken from their own text."""
    read = read_formatted(formatted)
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
