"""Language identification with segmentation-marginalised unigrams.

Each language gives every piece of a fixed public vocabulary a probability.
The likelihood of a word is the sum over all ways to cut it into pieces, found
by a forward pass; a text's likelihood is the product over its words.  Piece
probabilities come from expectation-maximisation over the words of labelled
texts, with the expected counts summed by Spark.

Words are runs of letters in lower case; longer runs than ``LONGEST`` letters
are scored in parts.  The fit reads at most ``per_language`` labelled documents
of each language, those with the lowest hash of their id; prediction reads
every whole text.

Edge cases: a null text or one without letters is ``und`` with score 0, as is
every text when nothing is labelled; letters outside the vocabulary count the
same for all languages; repeated rows are predicted separately; an empty table
gives no rows.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotgrid.llm.tables import releasing

UNKNOWN = "und"
PER_LANGUAGE = 1500
#: Parts of a language that are ranked on their own when the fit chooses its documents.
BUCKETS = 64
ROUNDS = 3
LONGEST = 32
#: Longest piece, in letters, and the probability of a letter outside the vocabulary.
PIECE = 10
RARE = 1e-7
START = "▁"
REMEMBERED = 250_000
#: Words scored in one go; a word takes about a kilobyte while it is scored.
TOGETHER = 10_000
#: Documents turned into Python texts at a time.
TEXTS = 500
_LETTERS = re.compile(r"[^\W\d_]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[str]:
    """Pieces of a sentencepiece vocabulary that consist of letters, in lower case."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= PIECE and (p == START or p.lstrip(START).isalpha()))


def word_runs(text: str) -> list[str]:
    """Lower-case runs of letters, long ones in parts."""
    runs = _LETTERS.findall(text.lower())
    runs = [r if r.isalpha() else "".join(filter(str.isalpha, r)) for r in runs]
    return [r[i:i + LONGEST] for r in runs for i in range(0, len(r), LONGEST)]


def _codes(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)


@dataclass
class Lattice:
    """Every vocabulary piece inside a list of words.

    ``pieces[n - 1][p]`` is the piece of ``n`` letters that starts at node ``p``;
    the number of pieces stands for none.  Words follow one another, each with
    one node more than letters.
    """

    first: np.ndarray
    sizes: np.ndarray
    pieces: list[np.ndarray]

    @classmethod
    def build(cls, runs: list[str], vocabulary: np.ndarray, numbers: np.ndarray) -> Lattice:
        codes = _codes([f"{START}{r}\0" for r in runs])
        codes[codes == 1] = 0
        sizes = np.array([len(r) + 1 for r in runs])
        first = np.cumsum(sizes + 1) - sizes - 1
        left = np.repeat(first + sizes, sizes + 1) - np.arange(len(codes))
        hashes, pieces = np.zeros(len(codes), np.uint64), []
        for n in range(1, PIECE + 1):
            ahead = np.zeros(len(codes), np.uint64)
            ahead[:max(0, len(codes) - n + 1)] = codes[n - 1:]
            hashes = hashes * _FACTOR + ahead
            found = np.full(len(codes), len(vocabulary))
            at = np.flatnonzero(left >= n)
            spot = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
            found[at] = np.where(vocabulary[spot] == hashes[at], numbers[spot], len(vocabulary))
            pieces.append(found)
        return cls(first, sizes, pieces)

    def likelihoods(self, probabilities: np.ndarray, backward: bool = False) -> np.ndarray:
        """Summed probability of all segmentations up to (or from) every node, per language."""
        total = np.zeros((len(self.pieces[0]), probabilities.shape[1]))
        total[self.first + self.sizes if backward else self.first] = 1
        for i in range(1, int(self.sizes.max()) + 1):
            words = np.flatnonzero(self.sizes >= i)
            node = self.first[words] + (self.sizes[words] - i if backward else i)
            for n in range(1, min(i, PIECE) + 1):
                start, other = (node, node + n) if backward else (node - n, node - n)
                chance = probabilities[self.pieces[n - 1][start]]
                if n == 1:
                    chance = np.maximum(chance, RARE)
                total[node] += total[other] * chance
        return total


@dataclass
class Model:
    languages: list[str]
    vocabulary: np.ndarray
    numbers: np.ndarray
    #: One row per piece and a last row of zeros for none; one column per language.
    probabilities: np.ndarray

    def lattice(self, runs: list[str]) -> Lattice:
        return Lattice.build(runs, self.vocabulary, self.numbers)

    def log_likelihoods(self, runs: list[str]) -> np.ndarray:
        found = [np.zeros((0, len(self.languages)))]
        for first in range(0, len(runs), TOGETHER):
            lattice = self.lattice(runs[first:first + TOGETHER])
            found.append(np.log(lattice.likelihoods(self.probabilities)[lattice.first + lattice.sizes]))
        return np.concatenate(found)


def untrained(pieces: list[str], languages: list[str]) -> Model:
    hashes = np.zeros(len(pieces), np.uint64)
    for i, piece in enumerate(pieces):
        for code in _codes([piece]):
            hashes[i:i + 1] = hashes[i:i + 1] * _FACTOR + code
    order = np.argsort(hashes)
    even = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    even[-1] = 0
    return Model(languages, hashes[order], order, even)


def fit(
    labelled: DataFrame,
    pieces: list[str],
    store: Callable[[DataFrame], DataFrame],
    per_language: int = PER_LANGUAGE,
    rounds: int = ROUNDS,
) -> Model:
    """Piece probabilities of every ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    chosen = labelled.where("lang is not null").select(
        "doc_id", "lang", F.xxhash64("doc_id").alias("key"), F.pmod(F.xxhash64("doc_id", F.lit("bucket")), F.lit(BUCKETS)).alias("bucket"))
    # The first of each bucket, then the first of those: no task ranks a whole language.
    for scope in (["lang", "bucket"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*scope).orderBy("key", "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_language)
    chosen = chosen.select("doc_id", "lang").distinct()
    texts = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"])

    @releasing
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                words = Counter(run for text in group["text"] for run in word_runs(text or ""))
                if words:
                    yield pd.DataFrame({"lang": lang, "run": list(words), "n": list(words.values())})

    counts = texts.mapInPandas(count, "lang string, run string, n long")
    counts = store(counts.groupBy("lang", "run").agg(F.sum("n").alias("n")))
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    model = untrained(pieces, languages)

    for _ in range(rounds if languages else 0):
        @releasing
        def expect(batches: Iterator[pd.DataFrame], model: Model = model) -> Iterator[pd.DataFrame]:
            for batch in batches:
                lattice = model.lattice(batch["run"].tolist())
                ahead = lattice.likelihoods(model.probabilities)
                behind = lattice.likelihoods(model.probabilities, backward=True)
                column = np.searchsorted(model.languages, batch["lang"].to_numpy().astype(str))
                word = np.repeat(np.arange(len(batch)), lattice.sizes + 1)
                weight = batch["n"].to_numpy() / ahead[lattice.first + lattice.sizes, column]
                sums = np.zeros(len(model.vocabulary) * len(model.languages))
                for n, found in enumerate(lattice.pieces, 1):
                    at = np.flatnonzero(found < len(model.vocabulary))
                    own = column[word[at]]
                    share = ahead[at, own] * model.probabilities[found[at], own] * behind[at + n, own] * weight[word[at]]
                    sums += np.bincount(found[at] * len(model.languages) + own, share, len(sums))
                full = np.flatnonzero(sums)
                yield pd.DataFrame({"cell": full, "n": sums[full]})

        # One row per piece and language at most.
        found = counts.mapInPandas(expect, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        table = np.full(len(pieces) * len(languages), 0.01)
        table[found["cell"]] += found["n"]
        table = table.reshape(len(pieces), len(languages))
        model.probabilities = np.vstack([table / table.sum(axis=0), np.zeros(len(languages))])
    return model


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, the most likely language ``lang_pred`` and its posterior ``score`` for every whole text."""

    @releasing
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        lettered = np.zeros(0, bool)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                stretches = [(t or "").split() for t in part.column("text").to_pylist()]
                if len(known) > REMEMBERED:
                    known.clear()
                    scores, lettered = scores[:0], lettered[:0]
                if new := list({s for x in stretches for s in x if s not in known}):
                    runs = [word_runs(s) for s in new]
                    owner = np.repeat(np.arange(len(new)), [len(r) for r in runs])
                    added = np.zeros((len(new), len(model.languages)))
                    if len(owner):
                        np.add.at(added, owner, model.log_likelihoods([r for x in runs for r in x]))
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    scores = np.vstack([scores, added])
                    lettered = np.append(lettered, np.bincount(owner, minlength=len(new)) > 0)
                names, sure = [], []
                for text in stretches:
                    rows = np.fromiter(map(known.__getitem__, text), np.int64, len(text))
                    if not lettered[rows].any():
                        names.append(UNKNOWN)
                        sure.append(0.0)
                        continue
                    total = scores[rows].sum(axis=0)
                    best = int(total.argmax())
                    names.append(model.languages[best])
                    sure.append(float(1 / np.exp(total - total[best]).sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(sure, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, "doc_id long, lang_pred string, score double")
