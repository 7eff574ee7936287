import numpy as np

from spotgrid.llm import topk

TABLE = "vec_id long, embedding array<float>, label string"


def brute_force(rows, asked, k):
    kept = {i: np.floor(1024 * np.array(e, np.float64)).astype(np.int64) for i, e, _ in rows
            if e is not None and all(x is not None and np.isfinite(x) for x in e)}
    found = set()
    for query in asked & kept.keys():
        scores = sorted((-int(v @ kept[query]), i) for i, v in kept.items() if i != query)[:k]
        found |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return found


def search(spark, rows, asked, **options):
    table = spark.createDataFrame(rows, TABLE).select("vec_id", topk.whole_components("embedding").alias("values"))
    queries = table.where(table.vec_id.isin(*asked))
    return {tuple(r) for r in topk.top_k(table, queries, **options).collect()}


def test_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=16) / 4)], "x") for i in range(700)]
    rows += [(i, rows[3][1], "copy") for i in range(700, 1000)]  # a third of the rows are one vector
    rows += [(1001, None, "x"), (1002, [None] * 16, "x"), (1003, [float("nan")] * 16, "x"), (1004, [float("inf")] * 16, "x")]
    rows += [(1005, [0.0] * 16, "zeros")]
    asked = set(range(0, 1006, 25)) | {1001, 1005}
    expected = brute_force(rows, asked, 10)
    assert search(spark, rows, asked) == expected
    assert search(spark, rows, asked, block=64) == expected


def test_few_vectors(spark):
    rows = [(0, [1.0, 2.0], "x"), (1, [3.0, -1.0], "x")]
    assert search(spark, rows, {0}) == {(0, 1, 1, 1024 * 1024)}
    assert search(spark, rows[:1], {0}) == set()
    assert search(spark, [], {0}) == set()


def test_search_stops_early():
    # Whatever is left out after stopping early cannot be among the best.
    rng = np.random.default_rng(2)
    vectors = rng.integers(-400, 400, (2000, 32))
    queries = vectors[:50]
    members = topk.search_block(queries, vectors, np.zeros((50, 2000), bool), 5)
    for query, found in zip(queries, members):
        assert set(np.argsort(-(vectors @ query))[:5]) <= set(found)
