import random

import pytest

from vitalspark.llm import components
from vitalspark.llm.components import connected_components


def plain_components(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in root}


rng = random.Random(3)
CASES = {
    "empty": [],
    "repeats, self-links and nulls": [(2, 1), (1, 2), (1, 2), (5, 5), (None, 3), (7, 9)],
    "chain": [(i, i + 1) for i in range(60)],
    "star": [(30, i) for i in range(60)],
    "random": [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(180)],
}


@pytest.mark.parametrize("case", CASES)
def test_components(spark, case):
    links = spark.createDataFrame(CASES[case], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {k: v for k, v in got.items() if k != v} == {k: v for k, v in plain_components(CASES[case]).items() if k != v}


def test_unfinished_components_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(components, "TURNS", 1)
    with pytest.raises(RuntimeError, match="still change"):
        connected_components(spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long"))
