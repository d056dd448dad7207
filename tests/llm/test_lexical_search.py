import math
import random
import re
from collections import Counter

import pytest

from vitalspark.llm import lexical_search
from vitalspark.llm.lexical_search import search


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, k):
    held = [(i, Counter(terms_of(t))) for i, t in documents if i is not None and terms_of(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in held:
            m = 100 - 50 + (50 * sum(c.values()) * n) // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)))
            scores.append((-s, doc_id))
        out += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out, key=repr)


@pytest.mark.parametrize("query_bytes, block_bits", [(60_000, 1 << 22), (400, 1 << 12)])
def test_equals_brute_force(spark, monkeypatch, query_bytes, block_bits):
    """Made-up texts whose words follow a steep law, so that some occur everywhere and often."""
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK_BITS", block_bits)
    rng = random.Random(query_bytes)
    word = lambda: f"{rng.choice(['w', 'W', 'é'])}{int(rng.paretovariate(0.7)) % 3000}"
    text = lambda n: rng.choice([" ", ", ", "-"]).join(word() for _ in range(n))
    documents = [(i, text(rng.randint(0, 200))) for i in range(400)]
    documents += [(1000 + i, documents[7][1]) for i in range(12)] + [(5, documents[5][1]), (None, "w1 w2"), (2000, None), (2001, " .. "), (2002, "w1 " * 20000)]
    items = [(i, text(rng.randint(1, 30))) for i in range(20)] + [(3, "w1"), (None, "w2 w2"), (90, None), (91, "..."), (92, "unheard"), (93, documents[7][1])]
    table = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, item long").repartition(5)
    got = search(table, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force(documents, items, 10)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(documents, items.limit(0)).count() == 0
    assert search(documents.limit(0), items).count() == 0
    assert [tuple(r)[:3] for r in search(documents, items).collect()] == [(1, 1, 1)]
