"""Exact duplicates by content-defined chunks.

1. Every text, with A-Z in lower case, is cut where its own content says so:
   at the first end of a sentence or line after ``SHORTEST`` characters.  A
   chunk is known by a 64-bit digest.
2. The chunks of all documents are deduplicated, so a passage crosses the
   network once per task that holds it, however many documents repeat it.
   This shows which digests stand for more than one chunk.  At a hundred
   billion chunks a few hundred do.
3. A document's recipe is the ordered list of its digests, with the chunk
   itself added wherever its digest isn't unique.  Texts are equal exactly if
   their recipes are, so from here on only recipes move.

Of equal documents the one with the largest id stays.  Everything is built from
Spark's own functions.

Edge cases: a null text counts as empty, and empty texts equal each other; rows
with the same id and text are kept or dropped together; a row without an id
stays only if no equal row has one; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST, LONGEST = 2048, 16384
#: Up to the first end of a sentence or line after the shortest length, or as much as allowed.
CHUNK = rf"(?s).{{{SHORTEST},{LONGEST}}}?(?:[.!?\n]|\z)|.{{1,{LONGEST}}}"
#: Groups with more than this share of all rows are sent to the rows; there are at most a thousand.
LARGE = 1 / 1000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_case(text: Column) -> Column:
    """A-Z in lower case, other letters as they are; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def chunks(text: Column) -> Column:
    """The text in pieces whose bounds depend on the content around them only."""
    return F.when(F.length(text) <= SHORTEST, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)))


def ambiguous_digests(pieces: DataFrame) -> list[int]:
    """Digests that stand for more than one chunk."""
    distinct = pieces.select("digest", "chunk").distinct()
    return [r[0] for r in distinct.groupBy("digest").count().where("count > 1").select("digest").collect()]


def exact_duplicates(docs: DataFrame, store: Callable[[DataFrame], DataFrame], digest_bits: int = 64) -> DataFrame:
    """Which document stays for each document.

    ``store`` writes a table to a shared folder and reads it back; results do
    not depend on ``digest_bits``.  Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the folded text.
    """

    def digest(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - digest_bits)

    cut = docs.select("doc_id", fold_case(F.col("text")).alias("folded")).withColumn("chunks", chunks(F.col("folded")))
    pieces = cut.select(F.explode("chunks").alias("chunk")).select(digest(F.col("chunk")).alias("digest"), "chunk")
    ambiguous = ambiguous_digests(pieces)
    recipes = store(cut.select(
        "doc_id", F.sha2("folded", 256).alias("text_sha256"),
        F.transform("chunks", digest).alias("digests"),
        F.filter("chunks", lambda c: digest(c).isin(ambiguous)).alias("spelt_out")))

    recipe = ["digests", "spelt_out"]
    groups = store(recipes.groupBy(*recipe).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    large = F.col("group_size") > LARGE * recipes.count()
    named = recipes.join(F.broadcast(groups.where(large)), recipe, "left")
    rest = named.where("group_size is null").select(*recipes.columns).join(groups.where(~large), recipe, "left")
    return named.where("group_size is not null").unionByName(rest).select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
