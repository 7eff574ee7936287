import hashlib
import random
from collections import defaultdict

import pytest

from spotgrid.llm import exact_dedup
from tests.llm.rows import ODD_TEXTS, documents

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[(text or "").translate(CAPITALS)].append(doc)
    return {
        (doc, max(ids), len(ids), doc == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for doc in ids
    }


def made_up_texts():
    rng = random.Random(5)
    long = [" ".join(rng.choice(["wind", "Sol", "vand", "kul.", "\n", "ÉTÉ"]) for _ in range(n)) for n in (400, 900, 4000)]
    near = [long[2][:-1] + "!", "x" + long[2], long[1] + long[0], long[0] + long[1]]
    unbroken = ["y" * 40_000, "y" * 40_001, "Y" * 40_000]
    return ODD_TEXTS + long + near + unbroken + [t.upper() for t in long] + [t.swapcase() for t in near] + ["hot"] * 60


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_equals_brute_force(spark, digest_bits):
    # With three bits nearly every digest stands for several chunks.
    texts = made_up_texts()
    found = exact_dedup.exact_duplicates(documents(spark, texts), lambda df: df, digest_bits)
    assert {tuple(r) for r in found.collect()} == brute_force(enumerate(texts))
    assert found.count() == len(texts)


def test_chunks_follow_the_content(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefgh .") for _ in range(60_000))
    rows = documents(spark, [text, "something new in front " + text])
    first, second = [r[0] for r in rows.orderBy("doc_id").select(exact_dedup.chunks(rows.text)).collect()]
    assert "".join(first) == text
    assert all(exact_dedup.SHORTEST <= len(c) <= exact_dedup.LONGEST + 1 for c in first[:-1])
    assert len(set(first) & set(second)) > len(first) / 2


def test_rows_without_ids_and_extra_columns(spark):
    rows = [(None, "a", 1), (3, "A", 2), (3, "a", 2), (None, "b", 3), (None, "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id long")
    found = exact_dedup.exact_duplicates(docs, lambda df: df).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (None, None, 2, True), (None, None, 2, True)], key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0), lambda df: df).count() == 0
