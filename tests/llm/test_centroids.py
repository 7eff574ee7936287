import hashlib

import numpy as np

from spotgrid.llm import centroids


def brute_force(rows, width, k, rounds):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == width and None not in v]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    centres = [list(v) for _, v in first]

    def near(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, vector in kept:
            groups[near(vector)[1]].append(vector)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in kept), centres


def run(spark, rows, width, **options):
    table = spark.createDataFrame(rows, "vec_id long, values array<bigint>").repartition(5)
    assigned, centres = centroids.cluster_vectors(table, lambda df: df, width, **options)
    return sorted(map(tuple, assigned.collect())), [r.centroid for r in centres.orderBy("cluster").collect()]


def test_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [(i, (rng.integers(0, 5, 4) * 9 + rng.integers(-3, 3, 4)).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 600)]  # a third of the rows are one vector
    odd = [(601, None), (602, [1, None, 2, 3]), (603, [1, 2]), (604, []), (605, [0, 0, 0, -9]), (606, [10**6, 0, 0, 0])]
    for k, rounds in ((8, 10), (40, 3), (1, 2)):
        assert run(spark, rows + odd, 4, k=k, rounds=rounds) == brute_force(rows + odd, 4, k, rounds)


def test_search_finds_the_first_of_the_nearest():
    # Few different values make many ties, also between equal centroids.
    rng = np.random.default_rng(9)
    for _ in range(50):
        vectors, centres = rng.integers(-2, 3, (200, 3)), rng.integers(-2, 3, (12, 3))
        distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        best, distance = centroids.nearest(vectors, centres)
        assert (best == distances.argmin(axis=1)).all()
        assert (distance == distances.min(axis=1)).all()


def test_few_vectors_and_large_values(spark):
    rows = [(1, [2**27 - 1, 0]), (2, [-(2**27) + 1, 0]), (3, [2**27, 0]), (None, [5, 5])]
    found, centres = run(spark, rows[:3], 2)
    assert [(i, d) for i, _, d in found] == [(1, 0), (2, 0)] and len(centres) == 2
    assert len(run(spark, rows[3:], 2)[0]) == 1
    assert run(spark, [], 2) == ([], [])


def test_digests(spark):
    rows = [(1, [0, 0]), (2, [0, 1]), (3, [9, 9])]
    table = spark.createDataFrame(rows, "vec_id long, values array<bigint>")
    found = centroids.cluster_digests(*centroids.cluster_vectors(table, lambda df: df, 2, k=2)).collect()
    assert {r.inertia for r in found} == {1}
    assert sum(r.cluster_inertia for r in found if r.vec_id != 2) == 1
    assert {r.centroid_sha256 for r in found} == {hashlib.sha256(t).hexdigest() for t in (b"0,0", b"9,9")}
