import random
import re

import pytest

from vitalspark.llm import benchmark_overlap
from vitalspark.llm.benchmark_overlap import find_overlap


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items, window):
    out = []
    for doc_id, text in documents:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            parts = words_of(item)
            n = min(window, len(parts))
            for i in range(len(parts) - n + 1) if n and item_id is not None else ():
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == parts[i : i + n]:
                        hit |= set(range(j, j + n))
                        found.add(str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("at_once", [200_000, 20])
def test_equals_brute_force(spark, monkeypatch, at_once):
    """Few different words, so that windows overlap, repeat and share beginnings and ends."""
    monkeypatch.setattr(benchmark_overlap, "WORDS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    words = lambda n, of="aAbé": [rng.choice(of) for _ in range(n)]
    items = [(i, " ".join(words(rng.randint(1 if i < 2 else 3, 14)))) for i in range(14)] + [(3, "b b b a b a a b"), (None, "a"), (90, None), (91, "..."), (92, "")]
    items[0], items[1] = (0, "é b a"), (1, "b-a é")
    documents = [(i, ", ".join(words(rng.randint(0, 60), "aAbéxyz" if i % 2 else "abé"))) for i in range(60)]
    documents += [(100, None), (101, ""), (None, items[5][1]), (7, documents[7][1]), (102, "x " * 5000 + items[6][1])]
    table = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, items string")
    got = find_overlap(table, spark.createDataFrame(items, "item_id long, text string"), window=6).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got), key=repr) == brute_force(documents, items, 6)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_overlap(documents, items).collect()] == [0]
    assert find_overlap(documents.limit(0), items).count() == 0
