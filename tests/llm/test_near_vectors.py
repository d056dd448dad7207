import numpy as np

from tests.llm.test_components import plain_components
from vitalspark.llm.near_vectors import link_vectors


def brute_force(rows, threshold):
    units = {}
    for i, (_, v) in enumerate(rows):
        if v and None not in v and np.isfinite(v).all() and np.any(v):
            units[i] = np.array(v) / np.abs(v).max()
            units[i] /= np.linalg.norm(units[i])
    links = [(i, j) for i in units for j in units if i != j and len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold]
    root = plain_components([(rows[i][0], rows[j][0]) for i, j in links])
    return sorted((k, sum(a == i for a, _ in links), root.get(k, k), root.get(k, k) == k) for i, (k, _) in enumerate(rows))


def vectors():
    rng = np.random.default_rng(5)
    out = []
    for base in rng.standard_normal((40, 16)):
        out += [base + rng.standard_normal(16) * s for s in (0.0, 0.0, 0.1, 0.2, 0.3)]
    hot = rng.standard_normal(16)
    out += [hot + rng.standard_normal(16) * 0.15 for _ in range(150)]
    out = [v.tolist() for v in out]
    out += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0], [2.0], [1e300] * 16, [1e-300] * 16]
    return [(7 * i % 1009, v) for i, v in enumerate(out)]


def test_equals_brute_force(spark):
    rows = vectors()
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, id string")
    got = link_vectors(table, missed=1e-6, block=40).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 0.95)


def test_empty_and_missing_ids(spark):
    schema = "vec_id long, embedding array<float>"
    assert link_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = link_vectors(spark.createDataFrame([(None, [1.0]), (None, [1.0]), (4, [1.0]), (4, [1.0])], schema)).collect()
    assert sorted(map(tuple, rows), key=repr) == [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True), (None, 0, None, True)]
