import os
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from spotgrid.llm import decontaminate, jobs
from tests.llm.rows import ODD_TEXTS, documents


@given(st.lists(st.integers(0, 5), min_size=1, max_size=30), st.lists(st.integers(0, 5), max_size=40))
def test_common_subsequence_equals_the_table_method(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    assert decontaminate.common_subsequence(np.array(a), np.array(b, np.int64)) == best[-1][-1]


def test_finds_exact_and_changed_passages(spark):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ["an", "in", "on", "er", "al", "ot", "ip"] * 3] + [f"w{i}" for i in range(4000)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(rng.randint(15, 60)) for _ in range(230)]  # more than one latent space holds
    texts, expected = [], set()
    for i in range(300):
        words = prose(rng.randint(30, 900))
        if i % 3 == 0:
            item, at = rng.randrange(len(items)), rng.randrange(len(words))
            leak = list(items[item])
            if i % 2:  # slightly paraphrased: two words replaced
                leak[3], leak[8] = prose(2)
            words[at:at] = leak
            expected.add((i, item))
        texts.append(" ".join(words).upper() if i % 5 == 0 else "\n".join(words))
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(998, None), (999, " ")], "item_id long, text string")
    rows = decontaminate.contaminated(documents(spark, texts + ODD_TEXTS), benchmark, lambda df: df.cache()).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == expected


def test_finds_items_without_their_last_words(spark):
    items = [[f"i{i}w{k}" for k in range(30)] for i in range(3)]
    texts = [" ".join(["before"] * 20 + item[:25] + ["after"] * 20) for item in items]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    rows = decontaminate.contaminated(documents(spark, texts), benchmark, lambda df: df.cache()).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 0), (1, 1), (2, 2)}


def test_answers_of_their_own_words_must_appear(spark):
    item = [f"w{k}" for k in range(30)]
    texts = [" ".join(["before"] * at + item + after) for at in (0, 29, 30, 45) for after in (["forty", "two"], ["after"] * 9)]
    benchmark = spark.createDataFrame(
        [(0, " ".join(item), "forty two"), (1, " ".join(item), None), (2, " ".join(item), " ")], "item_id long, text string, answer string")
    rows = decontaminate.contaminated(documents(spark, texts), benchmark, lambda df: df.cache()).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(d, i) for d in range(8) for i in (0, 1, 2) if i or d % 2 == 0}


def test_a_long_item_hides_no_short_ones(spark):
    short = [[f"i{i}w{k}" for k in range(15)] for i in range(20)]
    long = [f"long{k}" for k in range(600)]
    texts = [" ".join(long[10 * i:10 * i + 380] + item) for i, item in enumerate(short)] + [" ".join(long)] + ["other text"] * 300
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([*short, long])], "item_id long, text string")
    rows = decontaminate.contaminated(documents(spark, texts), benchmark, lambda df: df.cache()).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(21)}


def test_finds_a_short_item_in_many_documents(spark):
    items = [[f"i{i}w{k}" for k in range(15)] for i in range(40)]
    others = [word for item in items[1:] for word in item[::5]]
    texts = [" ".join((items[0] if i % 3 == 0 else []) + others[i % 90:][:14]) for i in range(300)]
    texts += [" ".join(items[0])] * 700  # now in most documents
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    for count in (300, 1000):
        rows = decontaminate.contaminated(documents(spark, texts[:count]), benchmark, lambda df: df.cache()).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == {(i, 0) for i in range(count) if i % 3 == 0 or i >= 300}


def test_whole_table_finds_every_copied_item(spark, sf001):
    docs = {r.doc_id: " ".join(r.text.lower().split()) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    items = {r.item_id: " ".join(r.text.lower().split()) for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()}
    expected = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    found = {(r.doc_id, r.item_id) for r in jobs.contaminated_documents(spark, sf001).collect()}
    assert expected and found == expected


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "some made up item")], "item_id long, text string")
    assert decontaminate.contaminated(documents(spark, []), benchmark, lambda df: df).count() == 0
    assert decontaminate.contaminated(documents(spark, ["text"]), benchmark.limit(0), lambda df: df).count() == 0
