"""Fill-in-the-middle: move a run of lines of each text behind its surroundings.

A model then learns to write the middle from what stands before and after it.
Two cuts at line bounds part a text into prefix, middle and suffix, which are
written after marks in one of two orders::

    psm   <P>prefix<S>suffix<M>middle
    spm   <S>suffix<P>prefix<M>middle

The cuts and the order depend on the document's id and a seed only.  A Fenwick
tree over fixed blocks of the text holds how many lines end in them and how
many characters they hold; a descent through the tree finds the block of a cut,
and only that block is searched.

Edge cases: null counts as empty; an empty text, or one that contains a mark,
stays ``plain``, as it is; a text of one line is cut before or after it; a null
id counts as an empty one; repeated rows give repeated rows; an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
#: Bytes of text that one leaf of the tree stands for.
BLOCK = 4096
#: Bytes of text rearranged before results are handed on.
CHUNK = 8 << 20
ARRANGED = "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output binary"


def characters(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of every UTF-8 character."""
    return (data & 0xC0) != 0x80


class LineIndex:
    """Finds where the first lines of a UTF-8 text end, in bytes and characters."""

    def __init__(self, raw: bytes):
        self._data = np.frombuffer(raw, np.uint8)
        begins = np.arange(0, len(raw), BLOCK)
        lines = np.add.reduceat(self._data == 10, begins, dtype=np.int64)
        lines[-1] += not raw.endswith(b"\n")
        points = np.add.reduceat(characters(self._data), begins, dtype=np.int64)
        self.n_lines = int(lines.sum())
        self._lines, self._points = [0, *lines.tolist()], [0, *points.tolist()]
        for node in range(1, len(self._lines)):
            above = node + (node & -node)
            if above < len(self._lines):
                self._lines[above] += self._lines[node]
                self._points[above] += self._points[node]

    def end_of(self, count: int) -> tuple[int, int]:
        """Bytes and characters in the first ``count`` lines."""
        if not count:
            return 0, 0
        block = points = 0
        step = 1 << (len(self._lines).bit_length() - 1)
        while step:
            node = block + step
            if node < len(self._lines) and self._lines[node] < count:
                block, count, points = node, count - self._lines[node], points + self._points[node]
            step //= 2
        inside = self._data[block * BLOCK:(block + 1) * BLOCK]
        ends = np.flatnonzero(inside == 10)
        size = int(ends[count - 1]) + 1 if count <= len(ends) else len(inside)
        return block * BLOCK + size, points + int(characters(inside[:size]).sum())


def arrange(raw: bytes, cuts: tuple[int, int], rearranged: bool, suffix_first: bool) -> tuple:
    """Number of lines, form, characters of prefix and middle, and the output of one text."""
    if not raw:
        return 0, "plain", None, None, raw
    index = LineIndex(raw)
    if not rearranged or any(mark in raw for mark in MARKS):
        return index.n_lines, "plain", None, None, raw
    first, last = sorted(cut % (index.n_lines + 1) for cut in cuts)
    (begin, before), (end, upto) = index.end_of(first), index.end_of(last)
    prefix, suffix = MARKS[0] + raw[:begin], MARKS[1] + raw[end:]
    around = suffix + prefix if suffix_first else prefix + suffix
    return (index.n_lines, "spm" if suffix_first else "psm", before, upto - before,
            around + MARKS[2] + raw[begin:end])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rearranged texts, ready for training.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of
    them as ``spm``.  Returns ``doc_id``, ``n_lines``, ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.
    """

    def rearrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["n_lines", "form", "prefix_chars", "middle_chars", "output"]
        for batch in batches:
            sizes = batch["raw"].str.len().cumsum() // CHUNK
            for _, part in batch.groupby(sizes.to_numpy(), sort=False):
                rows = [
                    arrange(raw, (h1, h2), h3 % 100 < percent, h4 % 100 < suffix_first)
                    for raw, h1, h2, h3, h4 in zip(part["raw"], part["h1"], part["h2"], part["h3"], part["h4"])
                ]
                out = pd.DataFrame(rows, columns=columns).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
                out.insert(0, "doc_id", part["doc_id"].astype("Int64").to_numpy())
                yield out

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("raw"), F.sha2(key, 256).alias("drawn"))
    numbers = [F.conv(F.substring("drawn", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    arranged = drawn.select("doc_id", "raw", *numbers).mapInPandas(rearrange, ARRANGED)
    return arranged.withColumn("output", F.col("output").cast("string"))


def restore(form: Column, output: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), 4)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
