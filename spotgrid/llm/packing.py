"""Packing: fill fixed-length training sequences with little padding.

Documents are cut into pieces no longer than a sequence.  Pieces are dealt to
random groups of similar size; within each group first-fit decreasing places
every piece into the first sequence with room, found in a tournament tree over
the room left in each sequence.  Groups are independent, so the work spreads
over any number of tasks and one task holds a single group.

Edge cases: a null or empty text is a piece with only the end token, repeated
rows are packed separately, and an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.llm import tokens
from spotgrid.llm.tables import releasing

SEQUENCE = 4096
GROUP_CHARS = 4_000_000
PIECES = "doc_id long, start long, doc_tokens long, ids binary, room_group long"
PLACED = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long"


def cut(docs: DataFrame, spec: str, end_id: int, length: int, groups: int) -> DataFrame:
    """Tokenise each document and cut its ids into pieces of at most ``length``."""

    @releasing
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with tokens.encoder(spec) as encoder:
            for batch in batches:
                for first in range(0, len(batch), 500):
                    rows = []
                    part = batch.iloc[first:first + 500]
                    for doc, key, ids in zip(part["doc_id"], part["deal"], encoder.encode(part["text"].tolist(), end_id)):
                        rows += [
                            (doc, start, len(ids), ids[start:start + length].tobytes(), (key + start // length) % groups)
                            for start in range(0, len(ids), length)
                        ]
                    out = pd.DataFrame(rows, columns=["doc_id", "start", "doc_tokens", "ids", "room_group"])
                    out["doc_id"] = out["doc_id"].astype("Int64")
                    yield out

    deal = F.pmod(F.xxhash64("doc_id", F.lit("deal")), F.lit(2**40)).alias("deal")
    return docs.select("doc_id", "text", deal).mapInPandas(pieces, PIECES)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; items go from largest to smallest."""
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    length: int = SEQUENCE,
    group_chars: int = GROUP_CHARS,
) -> DataFrame:
    """Pieces of all documents with their place in a sequence.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers;
    ``offset`` counts ids from the start of the sequence, without gaps.  Every
    sequence is padded to ``length``.  ``group_chars`` sets how many characters
    of text one group holds on average.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + chars // group_chars

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start"], kind="stable")
        sizes = group["ids"].str.len().to_numpy() // 4
        bins, offsets = first_fit_decreasing(sizes, length)
        number = int(group["room_group"].iloc[0])
        return group.drop(columns="room_group").assign(sequence_id=bins + (number << 32), offset=offsets)

    pieces = cut(docs, tokens.read_tokenizer(tokenizer), end_id, length, groups)
    return pieces.groupBy("room_group").applyInPandas(place, PLACED)


def piece_digests(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return packed.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )
