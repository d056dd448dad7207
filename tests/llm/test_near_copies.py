import random
import re

from tests.llm.test_components import plain_components
from vitalspark.llm.near_copies import link_copies


def plain_set(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, percent):
    sets = [(i, plain_set(t)) for i, t in rows]
    root = plain_components([(i, j) for i, a in sets for j, b in sets if a and b and 100 * len(a & b) >= percent * len(a | b)])
    return sorted((i, len(s), root.get(i, i), root.get(i, i) == i) for i, s in sets)


def texts():
    """Invented texts: unrelated ones, chains of small edits, a large group of copies, odd ones."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 5)))
    out = [None, "", " \n ", "one two", "One  two", "one two three four five", "ONE two\tthree four five", "\x00", "A b", "é" * 3000]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(3, 220))]
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base = list(base)
            base[rng.randrange(len(base))] = word()
            out.append(" ".join(base))
    base = [word() for _ in range(150)]
    for _ in range(160):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(150)] = word()
        out.append(" ".join(copy))
    rng.shuffle(out)
    return [(i * 3, t) for i, t in enumerate(out)]


def test_equals_brute_force(spark):
    rows = texts()
    table = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, id string, cluster int")
    for percent in (80, 85):
        got = sorted(tuple(r) for r in link_copies(table, percent=percent, missed=1e-6).collect())
        assert got == brute_force(rows, percent)


def test_empty_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert link_copies(spark.createDataFrame([], schema)).count() == 0
    rows = link_copies(spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b")], schema)).collect()
    assert sorted(map(tuple, rows), key=repr) == [(3, 1, 3, True), (None, 1, None, True), (None, 1, None, True)]
