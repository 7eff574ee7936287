"""Quality filter: perplexity under an n-gram model of trusted text.

An interpolated, modified Kneser-Ney model over runs of ``ORDER`` characters is
estimated per language on the documents marked as trusted.  Documents are put
into blocks; each block asks once for every distinct run it holds, so the
joins with the sharded counts stay small against the text, however often runs
repeat.  The resulting probabilities go to the texts where a count shows that
they are few, and the texts stay where they are; otherwise each block is joined
with the probabilities it asked for.  Both ways give the same losses.  One trusted document in five is kept out of the model and sets the
limit of its language: the ``QUANTILE`` of their perplexities (as mean loss)
plus its distance from the median, so that text the model has not seen passes
and text of another kind does not.

Short texts say little, so a document's mean is drawn towards that of trusted
text by the weight of ``PRIOR`` characters.

Edge cases: a null or empty text has no perplexity and is kept; a missing
language is a language of its own; in a language without trusted text every
document is kept; repeated rows are scored separately; an empty table gives no
rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotgrid.llm.tables import releasing, small_side

ORDER = 4
#: Characters fold into 16 bits, so a run fits one 64-bit number.
BITS = 16
BLOCK_CHARS = 8_000_000
#: Most probabilities, of 16 bytes each, sent to every worker.
TABLE_ROWS = 2_000_000
SLICE_CHARS = 1_000_000
PRIOR = 300
QUANTILE = 0.99
#: One trusted document in so many sets the limit instead of teaching the model.
HELD_OUT = 5
LEARN, LIMIT = 1, 2
SCORED = "doc_id long, lang string, use int, chars long, loss double"
Store = Callable[[DataFrame], DataFrame]


def runs(texts: list[str]) -> np.ndarray:
    """One number per character: it and the characters before it, latest lowest."""
    pad = "\n" * (ORDER - 1)
    data = np.frombuffer("".join(pad + t for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    data = data.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    codes = np.zeros(max(0, len(data) - ORDER + 1), np.uint64)
    for k in range(ORDER):
        codes = (codes << np.uint64(BITS)) | data[k:len(data) - ORDER + 1 + k]
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes + ORDER - 1) - sizes - ORDER + 1
    keep = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return codes[keep].view(np.int64)


def slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS or i == len(texts) - 1:
            yield first, i + 1
            first, size = i + 1, 0


def blocks(docs: DataFrame, with_texts: bool) -> DataFrame:
    """Blocks of documents of one language: distinct runs, trusted counts and, if asked for, compressed texts."""

    @releasing
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[tuple]] = {}
        sizes: dict[str, int] = {}

        def close(lang: str) -> pd.DataFrame:
            ids, texts, use = zip(*held.pop(lang))
            sizes.pop(lang)
            seen, counts = [], []
            for first, last in slices(texts):
                seen.append(np.unique(runs(texts[first:last])))
                known = [t for t, u in zip(texts[first:last], use[first:last]) if u == LEARN]
                if known:
                    counts.append(pd.Series(*np.unique(runs(known), return_counts=True)[::-1]))
            counted = pd.concat(counts).groupby(level=0).sum() if counts else pd.Series([], dtype="int64")
            return pd.DataFrame({
                "lang": [lang], "doc_ids": [ids], "sizes": [[len(t) for t in texts]], "use": [use],
                "packed": [zlib.compress("".join(texts).encode("utf-8", "surrogatepass"), 1) if with_texts else None],
                "runs": [np.unique(np.concatenate(seen))],
                "known_runs": [counted.index.to_numpy(np.int64)], "known_counts": [counted.to_numpy(np.int64)],
            })

        for batch in batches:
            for doc, text, lang, use in zip(batch["doc_id"], batch["text"], batch["lang"], batch["use"]):
                held.setdefault(lang, []).append((None if pd.isna(doc) else int(doc), text or "", use))
                sizes[lang] = sizes.get(lang, 0) + len(text or "")
                if sizes[lang] >= BLOCK_CHARS:
                    yield close(lang)
        for lang in list(held):
            yield close(lang)

    return docs.mapInPandas(
        gather, "lang string, doc_ids array<bigint>, sizes array<bigint>, use array<int>, packed binary, "
        "runs array<bigint>, known_runs array<bigint>, known_counts array<bigint>")


def tail(run: str, length: int):
    """The last ``length`` characters of a run."""
    return F.col(run).bitwiseAND(F.lit((1 << BITS * length) - 1)) if length < ORDER else F.col(run)


def probabilities(counts: DataFrame, wanted: DataFrame, store: Store) -> DataFrame:
    """Kneser-Ney probability of the last character of every wanted run.

    ``counts`` has ``lang``, ``run`` and ``n``; ``wanted`` has ``lang`` and
    ``run``.  Lower orders count the distinct characters in front of a run.
    """
    tables = {ORDER: counts}
    for length in range(ORDER - 1, 0, -1):
        tables[length] = store(tables[length + 1].groupBy("lang", tail("run", length).alias("run")).agg(F.count("*").alias("n")))
    found = None
    for length in range(1, ORDER + 1):
        table = tables[length]
        ones, twos, threes, fours = (F.sum((F.col("n") == k).cast("double")) for k in (1, 2, 3, 4))
        # One row per language: the discounts for runs seen once, twice and more often.
        y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
        discounts = table.groupBy("lang").agg(
            ones.alias("n1"), twos.alias("n2"), threes.alias("n3"), fours.alias("n4")).select(
            "lang", *(F.coalesce(F.least(F.greatest(k - (k + 1) * y * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")),
                                                    F.lit(0.1)), F.lit(k - 0.1)), F.lit(0.5)).alias(f"d{k}") for k in (1, 2, 3)))
        cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        cut_table = table.join(F.broadcast(discounts), "lang").select("lang", "run", "n", cut.alias("cut"))
        context = F.shiftrightunsigned("run", BITS)
        contexts = cut_table.groupBy("lang", context.alias("context")).agg(
            F.sum("n").alias("total"), F.sum("cut").alias("spared"))
        asked = wanted if length == ORDER else wanted.select("lang", tail("run", length).alias("run")).distinct()
        joined = asked.withColumn("context", context).join(cut_table, ["lang", "run"], "left").join(
            contexts, ["lang", "context"], "left")
        if found is None:
            joined = joined.withColumn("lower", F.lit(1 / (1 << BITS)))
        else:
            joined = joined.withColumn("shorter", tail("run", length - 1)).join(
                found.select("lang", F.col("run").alias("shorter"), F.col("p").alias("lower")), ["lang", "shorter"])
        own = F.coalesce((F.col("n") - F.col("cut")) / F.col("total"), F.lit(0.0))
        found = store(joined.select(
            "lang", "run", (own + F.coalesce(F.col("spared") / F.col("total"), F.lit(1.0)) * F.col("lower")).alias("p")))
    return found


def text_losses(texts: list[str], known: pd.Index, loss: np.ndarray) -> np.ndarray:
    """Summed loss of each text, given the loss of every run that occurs."""
    sizes = np.array([len(t) for t in texts])
    sums = []
    for first, last in slices(texts):
        each = np.append(0, np.cumsum(loss[known.get_indexer(runs(texts[first:last]))]))
        part = np.cumsum(sizes[first:last])
        sums.append(each[part] - each[part - sizes[first:last]])
    return np.concatenate(sums)


def losses_in_place(docs: DataFrame, chances: DataFrame) -> DataFrame:
    """Losses of all documents, with the whole table of probabilities at hand in every worker."""
    table = chances.select("lang", "run", "p").toArrow()
    parts = {lang: table.filter(pc.equal(table["lang"], lang)) for lang in pc.unique(table["lang"]).to_pylist()}
    shared = docs.sparkSession.sparkContext.broadcast({
        lang: (part["run"].to_numpy(), -np.log(part["p"].to_numpy())) for lang, part in parts.items()})

    @releasing
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, pd.Index] = {}
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                texts = [t or "" for t in part["text"]]
                found, loss = shared.value.get(lang, (np.zeros(0, np.int64), np.zeros(1)))
                if lang not in known:
                    known[lang] = pd.Index(found)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").to_numpy(), "lang": lang, "use": part["use"].to_numpy(),
                    "chars": [len(t) for t in texts], "loss": text_losses(texts, known[lang], loss)})

    return docs.mapInPandas(score, SCORED)


def losses(blocks: DataFrame) -> DataFrame:
    """Losses of every document in blocks that carry their answers."""

    @releasing
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                text, sizes = zlib.decompress(row.packed).decode("utf-8", "surrogatepass"), np.asarray(row.sizes)
                ends = np.cumsum(sizes).tolist()
                texts = [text[e - n:e] for e, n in zip(ends, sizes.tolist())]
                loss = text_losses(texts, pd.Index(np.asarray(row.run, np.int64)), -np.log(np.asarray(row.p)))
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], "Int64"),
                    "lang": row.lang, "use": np.asarray(row.use), "chars": sizes, "loss": loss,
                })

    return blocks.mapInPandas(score, SCORED)


def answered_blocks(docs: DataFrame, chances: DataFrame, store: Store) -> DataFrame:
    """Blocks of texts, each with the probabilities of the runs it holds."""
    held = store(blocks(docs, with_texts=True).withColumn("block", F.monotonically_increasing_id()))
    asked = held.select("block", "lang", F.explode("runs").alias("run"))
    answers = asked.join(chances, ["lang", "run"]).groupBy("block").agg(F.collect_list(F.struct("run", "p")).alias("answer"))
    return held.select("block", "lang", "doc_ids", "sizes", "use", "packed").join(answers, "block", "left").select(
        "lang", "doc_ids", "sizes", "use", "packed",
        F.coalesce("answer.run", F.array().cast("array<bigint>")).alias("run"),
        F.coalesce("answer.p", F.array().cast("array<double>")).alias("p"))


def judge(
    docs: DataFrame,
    trusted: DataFrame,
    store: Store,
    quantile: float = QUANTILE,
    table_rows: int = TABLE_ROWS,
) -> DataFrame:
    """Perplexity of every document and whether it is ``kept``.

    ``trusted`` holds the ``doc_id`` of documents to learn from; ``store`` writes
    a table to a shared folder and reads it back.  Returns ``doc_id``, ``lang``,
    ``perplexity``, ``threshold`` and ``kept``.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT))
    ids = trusted.select("doc_id").distinct().withColumn("use", F.when(fold == 0, LIMIT).otherwise(LEARN))
    marked = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")).join(
        small_side(ids), "doc_id", "left")
    marked = marked.withColumn("use", F.coalesce("use", F.lit(0)))
    held = store(blocks(marked, with_texts=False))
    pairs = F.explode(F.arrays_zip(F.col("known_runs").alias("run"), F.col("known_counts").alias("n")))
    counts = store(held.select("lang", pairs.alias("pair")).groupBy("lang", F.col("pair.run").alias("run")).agg(
        F.sum("pair.n").alias("n")))
    chances = probabilities(counts, store(held.select("lang", F.explode("runs").alias("run")).distinct()), store)
    if chances.count() <= table_rows:
        scored = store(losses_in_place(marked, chances))
    else:
        scored = store(losses(answered_blocks(marked, chances, store)))
    # One row per language.
    usual = scored.where("use > 0 and chars > 0").groupBy("lang").agg((F.sum("loss") / F.sum("chars")).alias("usual"))
    drawn = scored.join(F.broadcast(usual), "lang", "left").withColumn(
        "mean", (F.col("loss") + PRIOR * F.col("usual")) / (F.col("chars") + PRIOR))
    marks = F.percentile_approx("mean", [0.5, quantile], 10_000)
    limits = drawn.where((F.col("use") == LIMIT) & (F.col("chars") > 0)).groupBy("lang").agg(marks.alias("marks")).select(
        "lang", (2 * F.col("marks")[1] - F.col("marks")[0]).alias("limit"))
    return drawn.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", "lang",
        F.when(F.col("chars") > 0, F.exp(F.col("loss") / F.col("chars"))).alias("perplexity"),
        F.exp("limit").alias("threshold"),
        ((F.col("chars") == 0) | F.col("limit").isNull() | (F.col("mean") <= F.col("limit"))).alias("kept"),
    )
