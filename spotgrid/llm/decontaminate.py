"""Benchmark decontamination by latent semantic retrieval.

1. Document frequencies of all words that the benchmark uses, over all documents.
2. Items of similar length form a group.  For each group, documents are read as
   overlapping passages that hold any of its items in full.  Passages keep their benchmark words; those with too few of the items' rarest
   words to cover any item are dropped.
3. A distributed randomised SVD of these passages' TF-IDF vectors, with the
   items themselves among the rows, gives a latent space for every
   ``ITEMS`` items of a group.  A passage is a candidate for an item if its
   projection on the item there is as long as that of any passage covering the
   item, however frequent the item's words are and whatever else it holds.
4. A candidate counts if the longest common subsequence covers most of the
   item's words.  If the benchmark has an ``answer`` column, most of the item's
   answer must appear in the passage too.

The benchmark is a small table by nature: its words travel with the tasks.

Edge cases: null or empty items and texts never match; an item without an
answer needs none; repeated rows are
reported once per id; an empty table or benchmark gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.llm import words
from spotgrid.llm.tables import releasing

#: Items that share one latent space, and its dimensions.
ITEMS = 200
RANK = 256
#: Weight of words that nearly all documents hold.
LEAST_WEIGHT = 0.1
#: Items of one group are at most so many times as long as its shortest.
SPREAD = 4
COVERED = 0.7
#: A passage that covers an item holds at least so many of the item's rarest words.
RARE_WORDS = 3
ANSWER_FOUND = 0.6
Store = Callable[[DataFrame], DataFrame]
FOUND = "doc_id long, item_id long, cosine double, covered double"


@dataclass
class Benchmark:
    """Items as sequences of word numbers, with the words of their answers, if any."""

    ids: np.ndarray
    items: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray

    def groups(self) -> list[Benchmark]:
        """Benchmarks of items that are similar in length, answers included."""
        sizes = np.array([len(i) + len(a) for i, a in zip(self.items, self.answers)])
        found, order = [], np.argsort(sizes, kind="stable")
        while len(order):
            count = np.searchsorted(sizes[order], SPREAD * sizes[order[0]], "right")
            found.append(self.part(np.sort(order[:count])))
            order = order[count:]
        return found

    def part(self, chosen: np.ndarray) -> Benchmark:
        return Benchmark(self.ids[chosen], [self.items[i] for i in chosen], [self.answers[i] for i in chosen], self.vocabulary)

    @property
    def stride(self) -> int:
        return max(len(i) + len(a) for i, a in zip(self.items, self.answers))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers, the vocabulary's size for other words."""
        spot = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[spot] == hashes, spot, len(self.vocabulary))


def read_benchmark(table: DataFrame) -> Benchmark | None:
    """Read the items; None if no item has any word."""
    columns = ["item_id", "text", *(["answer"] if "answer" in table.columns else [])]
    rows = [r for r in table.where("item_id is not null").select(*columns).orderBy("item_id").collect() if (r.text or "").strip()]
    if not rows:
        return None
    hashes, counts = words.hash_words([r.text for r in rows] + [r.answer if "answer" in columns else None for r in rows])
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    parts = np.split(numbers, np.cumsum(counts)[:-1])
    kept = [i for i in range(len(rows)) if len(parts[i])]
    if not kept:
        return None
    return Benchmark(np.array([rows[i].item_id for i in kept]), [parts[i] for i in kept],
                     [parts[len(rows) + i] for i in kept], vocabulary)


def document_frequencies(docs: DataFrame, benchmark: Benchmark) -> tuple[int, np.ndarray]:
    """Documents in all, and with each benchmark word."""
    size = len(benchmark.vocabulary)

    @releasing
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(size + 1, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            sums[size] += len(texts)
            for first, last in words.in_chunks(texts):
                hashes, counts = words.hash_words(texts[first:last])
                numbers = benchmark.numbers(hashes)
                owner = np.repeat(np.arange(last - first), counts)[numbers < size]
                pairs = np.unique(owner * size + numbers[numbers < size])
                sums[:size] += np.bincount(pairs % size, minlength=size)
        yield pd.DataFrame({"word": np.arange(size + 1), "n": sums})

    rows = docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(size + 1, np.int64)
    for word, n in rows:
        found[word] = n
    return int(found[size]), found[:size]


def rare_words(benchmark: Benchmark, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Which words are among the rarest of an item, and how many of them any covering passage holds.

    Covering an item leaves out a fixed share of its words at most, so a little
    more than that share, taken from the rarest, can't be left out altogether.
    """
    needed = [int(np.ceil(COVERED * len(item) - 1e-9)) for item in benchmark.items]
    least = min(RARE_WORDS, *needed)
    rare = np.zeros(len(weights) + 1, np.int64)
    for item, need in zip(benchmark.items, needed):
        rare[item[np.argsort(-weights[item], kind="stable")][:len(item) - need + least]] = 1
    return rare, least


def passages(docs: DataFrame, groups: list[Benchmark], weights: np.ndarray) -> DataFrame:
    """``doc_id`` and the benchmark words of every passage with enough rare words to cover an item of its ``group``."""
    size = len(weights)
    cuts = [(group.stride, *rare_words(group, weights)) for group in groups]
    benchmark = groups[0].part(np.arange(0))

    @releasing
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for first, last in words.in_chunks(texts):
                hashes, counts = words.hash_words(texts[first:last])
                numbers = benchmark.numbers(hashes)
                ends = np.cumsum(counts)
                for group, (stride, rare, least) in enumerate(cuts):
                    telling = np.append(0, np.cumsum(rare[numbers]))
                    steps = np.maximum(-(-counts // stride) - 1, 1)
                    owner = np.repeat(np.arange(last - first), steps)
                    begin = (ends - counts)[owner] + stride * (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps))
                    end = np.minimum(begin + 2 * stride, ends[owner])
                    kept = np.flatnonzero(telling[end] - telling[begin] >= least)
                    if not len(kept):
                        continue
                    held = [numbers[b:e] for b, e in zip(begin[kept], end[kept])]
                    yield pd.DataFrame({
                        "group": group,
                        "doc_id": ids[first:last][owner[kept]],
                        "words": [x[x < size].astype("<i4").tobytes() for x in held],
                    })

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(cut, "group int, doc_id long, words binary")


def weighted(sequences: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors."""
    found = np.zeros((len(sequences), len(weights)), np.float32)
    terms = np.concatenate(sequences)
    row = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
    np.add.at(found.reshape(-1), row * len(weights) + terms, weights[terms])
    return found


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def least_projections(items: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Length that the projection of a covering passage on each item has at least.

    It is reached by a passage that holds only the item's most frequent words.
    The last digits are left to rounding.
    """
    lightest = [np.sort(weights[i] ** 2)[:int(np.ceil(COVERED * len(i) - 1e-9))].sum() for i in items]
    return 0.99 * np.array(lightest) / np.linalg.norm(weighted(items, weights), axis=1)


def sequences(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(b, "<i4") for b in column]


def latent_space(held: DataFrame, items: np.ndarray, weights: np.ndarray, seed: int = 1) -> np.ndarray:
    """Right singular vectors of passages and items, by a randomised range finder.

    The items' own directions are always part of the space; probes find the rest.
    Tasks send sums with one row per benchmark word, whatever the corpus holds.
    """
    rank = max(1, min(RANK, len(weights)) - len(items))
    probes = np.random.default_rng(seed).normal(size=(len(weights), rank)).astype(np.float32)

    @releasing
    def product(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(weights), rank), np.float32)
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = unit(weighted(sequences(batch["words"].iloc[first:first + 500]), weights))
                sums += rows.T @ (rows @ probes)
        full = np.flatnonzero(sums.any(axis=1))
        if len(full):
            yield pd.DataFrame({"word": full, "row": [r.tobytes() for r in sums[full]]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(r, np.float32) for r in rows["row"]], axis=0, dtype=np.float32)
        return pd.DataFrame({"word": rows["word"].iloc[:1], "row": [total.tobytes()]})

    schema = "word long, row binary"
    image = np.zeros((len(weights), rank), np.float32)
    summed = held.select("words").mapInPandas(product, schema).groupBy("word").applyInPandas(add, schema)
    for word, row in summed.toLocalIterator():
        image[word] = np.frombuffer(row, np.float32)
    basis, _ = np.linalg.qr(np.hstack([items.T, image]))
    return basis.astype(np.float32)


def common_subsequence(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, on the bits of one number."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for word in passage.tolist():
        if word in places:
            hit = state & places[word]
            state = ((state + hit) | (state - hit)) & full
    return len(item) - state.bit_count()


def search(held: DataFrame, benchmark: Benchmark, weights: np.ndarray) -> DataFrame:
    """Matches of passages with items that share one latent space."""
    items, answers = benchmark.items, benchmark.answers
    rows = unit(weighted(items, weights))
    space = latent_space(held, rows, weights)
    latent, least = unit(rows @ space), least_projections(items, weights)

    @releasing
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                texts = sequences(part["words"])
                own = weighted(texts, weights) @ space
                projections, lengths = own @ latent.T, np.linalg.norm(own, axis=1)
                for p, i in zip(*np.nonzero(projections >= least)):
                    covered = common_subsequence(items[i], texts[p]) / len(items[i])
                    if covered >= COVERED and np.isin(answers[i], texts[p]).sum() >= ANSWER_FOUND * len(answers[i]):
                        found.append((part["doc_id"].iloc[p], benchmark.ids[i], float(projections[p, i] / lengths[p]), covered))
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "covered"])

    return held.mapInPandas(match, FOUND)


def contaminated(docs: DataFrame, benchmark_table: DataFrame, store: Store) -> DataFrame:
    """Documents that hold a benchmark item, word for word or slightly changed.

    ``store`` writes a table to a shared folder and reads it back.  Returns one
    row per ``doc_id`` and ``item_id`` with the best ``cosine`` and the share of
    the item that is ``covered``.
    """
    benchmark = read_benchmark(benchmark_table)
    if benchmark is None:
        return docs.sparkSession.createDataFrame([], FOUND)
    total, frequencies = document_frequencies(docs, benchmark)
    weights = np.maximum(np.log((total + 1) / (frequencies + 0.5)), LEAST_WEIGHT).astype(np.float32)
    # Words of answers alone don't say which item a passage is about.
    weights[np.setdiff1d(np.arange(len(weights)), np.concatenate(benchmark.items))] = 0
    groups = benchmark.groups()
    held = store(passages(docs, groups, weights))
    parts = [
        search(held.where(F.col("group") == number), group.part(np.arange(first, min(first + ITEMS, len(group.items)))), weights)
        for number, group in enumerate(groups) for first in range(0, len(group.items), ITEMS)]
    matches = reduce(DataFrame.union, parts)
    return matches.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("covered").alias("covered"))
