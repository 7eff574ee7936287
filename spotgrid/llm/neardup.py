"""Near-duplicate documents by an inverted join over MinHash coordinates.

1. Every document becomes the set of its word shingles and a signature of
   minimum hashes.  Documents with equal sets collapse to their smallest id.
2. Each set is posted under its coordinate-value pairs.  Two sets that agree
   in ``MATCHES`` of ``COORDINATES`` must share one of the rarest
   ``COORDINATES - MATCHES + 1`` pairs of each, so only that prefix is posted
   and values shared by a common passage hardly ever are.
3. Within a posting list, collisions are counted between each set and those
   not yet reached; sets reached once are skipped afterwards.  A list gives at
   most one link per member.
4. The sets of each resulting cluster meet once more, in full, and only pairs
   with enough common shingles are linked.

Long lists and large clusters are split into blocks whose pairs are separate
groups, so a task holds two blocks at most and no pair is left out.  Signatures
miss a pair at exactly 80 % similarity about once in ten thousand times.

Edge cases: a text with fewer words than a shingle has one shingle of all its
words; a null text or one without words has none and is linked with nothing;
rows with the same id count as one document; a row without an id is its own
component with a null id; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.llm import words
from spotgrid.llm.components import connected
from spotgrid.llm.tables import releasing, small_side

COORDINATES = 32
#: Agreeing coordinates that make two sets candidates: four deviations below what 80 % similarity gives.
MATCHES = 16
#: Most members of a posting list or cluster that one block holds.
BLOCK = 4096
_SALTS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64)


def _split(sets: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    return [np.unique(x) for x in np.split(sets, np.cumsum(counts)[:-1])]


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit print of the set and its MinHash signature per document."""

    @releasing
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for first, last in words.in_chunks(texts):
                found, counts = words.shingles(*words.hash_words(texts[first:last]), width)
                sets = _split(found, counts)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                begins = (np.cumsum(sizes) - sizes)[full]
                values = np.concatenate(sets)
                sign = np.zeros((len(sets), COORDINATES), np.int64)
                prints = np.zeros((len(sets), 2), np.int64)
                if len(full):
                    for k, salt in enumerate(_SALTS):
                        lowest = np.minimum.reduceat((values ^ salt) * np.uint64(0x9FB21C651E98DF25), begins)
                        sign[full, k] = words.mix(lowest + np.uint64(k)).view(np.int64)
                    for k in (0, 1):
                        sums = np.add.reduceat(words.mix(values + np.uint64(977 * (k + 1))), begins)
                        prints[full, k] = sums.view(np.int64)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first:last].to_numpy(), "n_shingles": sizes,
                    "print1": prints[:, 0], "print2": prints[:, 1], "signature": list(sign),
                })

    return docs.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, print1 long, print2 long, signature array<bigint>")


def prefixes(sets: DataFrame) -> DataFrame:
    """The rarest coordinate-value pairs of each set that another set shares."""
    posted = sets.select("id", F.explode("signature").alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("members")).where("members > 1")
    ranked = posted.join(shared, "value").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("members", "value"))).alias("pairs"))
    alone = COORDINATES - F.size("pairs")
    prefix = F.slice("pairs", 1, F.greatest(F.lit(COORDINATES - MATCHES + 1) - alone, F.lit(0)))
    kept = ranked.select("id", F.explode(prefix).alias("pair"))
    return kept.select("id", F.col("pair.value").alias("value"), F.col("pair.members").alias("members"))


def in_blocks(rows: DataFrame, key: str, block: int) -> DataFrame:
    """Adds ``low`` and ``high``: members of a key meet in every pair of its blocks.

    A key with up to ``block`` members is a single block.
    """
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks)
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = rows.withColumn("own", own).withColumn("other", other)
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    return dealt.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high", "id")


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches into groups, joining those that span two batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        new = (batch[keys] != batch[keys].shift()).any(axis=1).to_numpy()
        cuts = [*np.flatnonzero(new).tolist(), len(batch)]
        if held and len(batch) and (batch[keys].iloc[0] == held[-1][keys].iloc[0]).all():
            cuts[0] = 0
            held.append(batch.iloc[:cuts[1]])
            cuts = cuts[1:]
        for first, last in zip(cuts, cuts[1:]):
            if held:
                yield pd.concat(held) if len(held) > 1 else held[0]
            held = [batch.iloc[first:last]]
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]


def reach(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of each member's component; ``near(x, left)`` tells which of ``left`` link to ``x``."""
    root = np.arange(size)
    left = np.arange(size)
    while len(left) > 1:
        start, left, queue = left[0], left[1:], [left[0]]
        while queue and len(left):
            hit = near(queue.pop(), left)
            root[left[hit]] = start
            queue += left[hit].tolist()
            left = left[~hit]
    return root


def candidate_links(postings: DataFrame, matches: int) -> DataFrame:
    """Links between sets that agree in enough coordinates, one per member of a list at most."""

    @releasing
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["value", "low", "high"]):
            if len(group) > 1:
                ids, sign = group["id"].to_numpy(), np.stack(group["signature"].to_numpy())
                root = reach(len(ids), lambda x, left: (sign[left] == sign[x]).sum(axis=1) >= matches)
                linked = root != np.arange(len(ids))
                if linked.any():
                    yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    rows = postings.select("value", "low", "high", "id", "signature")
    return rows.mapInPandas(merge, "a long, b long")


def confirmed_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within clusters whose full shingle sets are similar enough."""

    @releasing
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["cluster", "low", "high"]):
            ids = group["id"].to_numpy()
            found, counts = words.shingles(*words.hash_words(group["text"].tolist()), width)
            sets = _split(found, counts)
            sizes = np.array([len(s) for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            _, number = np.unique(np.concatenate(sets), return_inverse=True)
            order = np.argsort(number, kind="stable")
            lists = np.split(owner[order], np.cumsum(np.bincount(number))[:-1])
            of_set = np.split(number, np.cumsum(sizes)[:-1])

            def near(x: int, left: np.ndarray) -> np.ndarray:
                common = np.bincount(np.concatenate([lists[n] for n in of_set[x]]), minlength=len(sets))[left]
                return 100 * common >= percent * (sizes[x] + sizes[left] - common)

            root = reach(len(ids), near)
            linked = root != np.arange(len(ids))
            if linked.any():
                yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    rows = members.select("cluster", "low", "high", "id", "text")
    return rows.mapInPandas(confirm, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    width: int = 5,
    percent: int = 80,
    block: int = BLOCK,
) -> DataFrame:
    """Component of every document under links of at least ``percent`` similarity.

    ``store`` writes a table to a shared folder and reads it back.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable) and
    ``kept`` (whether the document is that one).
    """
    signed = store(signatures(docs, width))
    prints = ["print1", "print2", "n_shingles"]
    classes = store(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*prints).agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature")))
    postings = prefixes(classes).join(classes.select("id", "signature"), "id")
    clusters = connected(candidate_links(in_blocks(postings, "value", block), MATCHES), store)
    clusters = clusters.withColumnRenamed("component", "cluster")
    counted = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("members")), "cluster")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(small_side(counted), "id")
    linked = connected(confirmed_links(in_blocks(texts, "cluster", block), width, percent), store)
    members = classes.select(*prints, "id").join(linked, "id", "left").select(
        *prints, F.coalesce("component", "id").alias("component"))
    # Sets with equal prints belong together even where the same id was used twice.
    return signed.drop("signature").join(members, prints, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"),
    )
