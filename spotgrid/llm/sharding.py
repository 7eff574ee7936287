"""Sharding by histogram sort: near-equal bytes in every shard, one exchange.

Documents are ordered by a 64-bit key: a hash of the text in the upper bits,
then a hash of the id.  Equal texts therefore lie side by side, and a large
group of copies can still be split between shards.  Boundaries are found by
counting: each round sums the exact bytes between candidate keys over all
partitions and narrows every boundary to the interval that holds its target,
until the bytes in that interval are within tolerance.  Only then do the
documents move, once.

Edge cases: a null text has no bytes of its own, a null id counts as one more
value, repeated rows stay separate rows, one very long document can exceed the
shard's share, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes each document takes besides its text.
OVERHEAD = 16
#: Candidate boundaries tried at once between two keys.
PROBES = 64
#: Share of a range's bytes by which a boundary may miss its target.
TOLERANCE = 0.001
#: Bytes of the ranges that shards are made of; a task sorts one range.
RANGE_BYTES = 64 << 20
COPY_BITS = 24
LAST = (1 << 63) - 1


def document_bytes(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def sort_key(text: Column, doc_id: Column) -> Column:
    """Non-negative key; its lowest bits only tell copies apart."""
    copies = (1 << COPY_BITS) - 1
    upper = F.shiftrightunsigned(F.xxhash64(text), 1).bitwiseAND(F.lit(LAST - copies))
    return upper.bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(copies)))


def bytes_between(keys: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Exact bytes in front of the first probe and from each probe to the next."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            np.add.at(sums, np.searchsorted(probes, batch["key"], side="right"), batch["size"])
        full = np.flatnonzero(sums)
        yield pd.DataFrame({"slot": full, "size": sums[full]})

    rows = keys.mapInPandas(count, "slot long, size long").groupBy("slot").agg(F.sum("size").alias("size")).collect()
    sums = np.zeros(len(probes) + 1, np.int64)
    for slot, size in rows:
        sums[slot] = size
    return sums


def probes_within(low: int, high: int) -> list[int]:
    """Evenly spaced keys between two; they fall between groups of copies while there is room."""
    step = max(1, (high - low) // PROBES)
    grain = 1 << COPY_BITS if step >= 1 << COPY_BITS else 1
    return [k for i in range(1, PROBES + 1) if low < (k := (low + i * step) // grain * grain) < high]


def boundaries(keys: DataFrame, total: int, ranges: int, tolerance: float) -> np.ndarray:
    """First keys of all ranges but the first, each near its share of the bytes."""
    targets = [total * i // ranges for i in range(1, ranges)]
    # Per target: two keys around it and the bytes in front of each.
    around = {t: (0, LAST, 0, total) for t in targets}
    found: dict[int, int] = {}
    while around:
        probes = np.array(sorted({k for low, high, *_ in around.values() for k in [low, high, *probes_within(low, high)]}))
        below = np.cumsum(bytes_between(keys, probes))
        for target, (low, high, under, over) in list(around.items()):
            first, last = np.searchsorted(probes, [low, high])
            counts = below[first:last + 1]
            at = first + int(np.searchsorted(counts, target, side="right")) - 1
            at = min(max(at, first), last - 1)
            low, high = int(probes[at]), int(probes[at + 1])
            under, over = int(below[at]), int(below[at + 1])
            near, miss = (low, target - under) if target - under <= over - target else (high, over - target)
            if miss <= tolerance * total / ranges or high - low <= 1:
                found[target] = near
                del around[target]
            else:
                around[target] = (low, high, under, over)
    return np.array([found[t] for t in targets], np.int64)


def shard(
    docs: DataFrame,
    keys: DataFrame,
    shards: int,
    tolerance: float = TOLERANCE,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Deal ``docs`` into shards of near-equal bytes.

    ``keys`` is :func:`document_keys` of the same rows, stored by the caller,
    since every round reads it.  Returns ``doc_id`` and ``text`` with ``size``,
    ``shard`` and ``slot``, the document's place in its shard.  A shard is a
    whole number of ranges, so no task has to hold or number a full shard.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = shards * max(1, -(-total // (shards * range_bytes)))
    firsts = boundaries(keys, total, ranges, tolerance) if total else np.zeros(0, np.int64)

    @F.pandas_udf("long")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, key, side="right"))

    per_shard = ranges // shards
    counts = np.zeros(ranges, np.int64)
    for number, count in keys.groupBy(range_of("key")).count().collect():
        counts[number] = count
    earlier = np.cumsum(counts) - counts
    earlier -= np.repeat(earlier[::per_shard], per_shard)

    @F.pandas_udf("long")
    def rows_before(number: pd.Series) -> pd.Series:
        return pd.Series(earlier[number])

    in_range = Window.partitionBy("_range").orderBy("_key", "doc_id")
    keyed = docs.select("doc_id", "text", sort_key(F.col("text"), F.col("doc_id")).alias("_key"))
    return keyed.withColumn("_range", range_of("_key")).select(
        "doc_id", "text", document_bytes(F.col("text")).alias("size"),
        F.floor(F.col("_range") / per_shard).cast("int").alias("shard"),
        (rows_before("_range") + F.row_number().over(in_range) - 1).cast("long").alias("slot"),
    )


def document_keys(docs: DataFrame) -> DataFrame:
    """Sort key and size of every document: 16 bytes a row, all that the search for boundaries reads."""
    return docs.select(
        sort_key(F.col("text"), F.col("doc_id")).alias("key"), document_bytes(F.col("text")).alias("size"))
