"""Token files: word-aligned Simple-8b blocks of token ids.

A 64-bit word holds a selector in its top 4 bits and, in the 60 bits below, as
many ids as fit at one width.  The last selector is an escape: the next word
holds one id in full.  A block holds whole documents; each document starts on
a word of its own, so the block's word offsets let a reader decode one
document or, by selector, all of them at once.

Blocks are stored as rows of a Parquet table, which gives committed, retried
and splittable writes on any file system.

Edge cases: documents are stored in ascending ``doc_id`` order, nulls first,
ties by text; a null or empty text holds only the end token; an empty table
gives a table without blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.llm import tokens

#: Ids per word and bits per id, by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60)]
ESCAPE = 15
BLOCK_IDS = 1 << 18
BLOCKS = "part int, part_start bigint, doc_ids array<bigint>, lengths array<bigint>, word_offsets array<bigint>, words binary"


def pack_words(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all documents and each document's first word.

    ``ids`` holds the documents one after another, ``lengths`` their sizes.
    """
    ids = ids.astype(np.uint64)
    total = len(ids)
    left = np.minimum(np.repeat(np.cumsum(lengths), lengths) - np.arange(total), LAYOUTS[0][0]).astype(np.uint8)
    # The first layout wide enough for each id, then for each run of ids as long as a layout holds.
    widest = np.zeros(total, np.uint8)
    for _, bits in LAYOUTS:
        widest += ids >= np.uint64(1 << bits)
    count, selector, size = np.zeros(total, np.uint8), np.full(total, ESCAPE, np.uint8), 1
    for code in range(len(LAYOUTS) - 1, -1, -1):
        n = LAYOUTS[code][0]
        if n > total:
            break
        if n > size:  # two runs of the size before, which overlap or meet
            widest, size = np.maximum(widest[:total - n + 1], widest[n - size:]), n
        fits = (widest <= code) & (left[:total - n + 1] >= n)
        np.copyto(count[:len(fits)], n, where=fits)
        np.copyto(selector[:len(fits)], code, where=fits)
    step, starts, i = np.maximum(count, 1).tolist(), [], 0
    while i < total:
        starts.append(i)
        i += step[i]
    starts = np.array(starts, np.int64)
    chosen = selector[starts].astype(np.int64)
    place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(chosen == ESCAPE)])[:-1]
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    words[place] = chosen.astype(np.uint64) << np.uint64(60)
    words[place[chosen == ESCAPE] + 1] = ids[starts[chosen == ESCAPE]]
    for code, (n, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(chosen == code)
        first, filled = starts[mine], words[place[mine]]
        for k in range(n if len(mine) else 0):
            filled |= ids[first + k] << np.uint64(k * bits)
        words[place[mine]] = filled
    firsts = np.searchsorted(starts, np.cumsum(lengths) - lengths)
    return words, np.append(place, len(words))[firsts]


def unpack_words(words: np.ndarray) -> np.ndarray:
    """All ids of a run of words that starts at a document's first word."""
    codes = (words >> np.uint64(60)).astype(np.int64)
    if (codes == ESCAPE).any():
        raw, skip = np.zeros(len(words), bool), -1
        for i in np.flatnonzero(codes == ESCAPE).tolist():  # a raw word can look like an escape itself
            if i != skip:
                raw[i + 1], skip = True, i + 1
        codes[raw] = -1
    counts = np.array([n for n, _ in LAYOUTS] + [0, 1, 0])[codes]
    begins = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for code, (n, bits) in enumerate(LAYOUTS):
        mine = np.flatnonzero(codes == code)
        first, filled = begins[mine], words[mine]
        for k in range(n if len(mine) else 0):
            ids[first + k] = (filled >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    escapes = np.flatnonzero(codes == ESCAPE)
    ids[begins[escapes]] = words[escapes + 1]
    return ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, block_ids: int = BLOCK_IDS,
) -> None:
    """Encode all documents into a new table of blocks at ``path``.

    Rows are dealt by ``doc_id`` range, so ``part`` and ``block`` follow the
    documents' order.  A block closes once it holds ``block_ids`` ids.
    """
    spec = tokens.read_tokenizer(tokenizer)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[np.ndarray] = []

        def close() -> pd.DataFrame:
            lengths = np.array([len(x) for x in held], np.int64)
            words, offsets = pack_words(np.concatenate(held), lengths)
            return pd.DataFrame({
                "part": [part], "part_start": [before], "doc_ids": [doc_ids], "lengths": [lengths],
                "word_offsets": [offsets], "words": [words.astype("<u8").tobytes()],
            })

        size = 0
        with tokens.encoder(spec) as encoder:
            for batch in batches:
                for doc, text in zip(batch["doc_id"], batch["text"]):
                    ids = encoder.encode([text], end_id)[0]
                    doc_ids.append(None if pd.isna(doc) else int(doc))
                    held.append(ids)
                    size += len(ids)
                    if size >= block_ids:
                        yield close()
                        doc_ids, held, size, before = [], [], 0, before + size
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Decode blocks: one row per document with its ids and global position.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    # One row for each task that wrote blocks, whatever the documents hold.
    parts = blocks.groupBy("part").agg(F.sum(held).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack_words(np.frombuffer(row.words, "<u8")).astype("<u4")
                ends = np.cumsum(row.lengths)
                yield pd.DataFrame({
                    "part": row.part,
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], "Int64"),
                    "within": row.part_start + ends - row.lengths,
                    "n_tokens": row.lengths,
                    "ids": [ids[e - n:e].tobytes() for e, n in zip(ends, row.lengths)],
                })

    decoded = blocks.select("part", "part_start", "doc_ids", "lengths", "words").mapInPandas(
        documents, "part int, doc_id long, within long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("begin") + F.col("within")).alias("start"), "n_tokens", "ids")
