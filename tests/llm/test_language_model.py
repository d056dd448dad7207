import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitalspark.llm import language_model
from vitalspark.llm.language_model import Model, Spelling, perplexity, score_texts, scored_texts, seat, spelled, word_chances
from vitalspark.sources.tables import read_table


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_counts_equal_plain_ones_and_perplexity_falls(spark, data_root, monkeypatch):
    tables = f"{data_root}/sf0.1"
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 300_000)
    scores = scored_texts(spark, tables)
    got = {r.doc_id: r for r in scores.collect()}
    texts = {r.doc_id: tokens(r.text) for r in read_table(spark, tables, "documents").collect()}
    known = Counter(w for i, t in texts.items() if not got[i].held_out for w in t)
    n = sum(known.values())
    assert got.keys() == texts.keys()
    for i, words in texts.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((known[w] + 1) / (n + len(known) + 1)) for w in words))
    by_side = {r.held_out: r for r in perplexity(scores).collect()}
    assert by_side[True].perplexity < 0.7 * by_side[True].base_perplexity
    assert by_side[False].perplexity < by_side[False].base_perplexity


def test_spelling_is_a_distribution():
    places, _ = spelled(pa.array([b"abba", b"", b"\xc3\xa9a", b"baab"], pa.binary()))
    known, n = np.unique(places, return_counts=True)
    model = Spelling(known, n * 5, 1, Spelling(known, n, 0))
    for context in [*np.unique(places >> 8), 1 << 13]:
        assert model.chance((int(context) << 8) + np.arange(256)).sum() == pytest.approx(1)


def test_words_leave_the_rest_to_spelling():
    """Known words and the weight of new tables together have the probability of all words."""
    words = pa.array([b"abba", b"", b"baab"], pa.binary())
    places, n = np.unique(spelled(words)[0], return_counts=True)
    customers, tables = np.array([7, 3, 1]), np.array([2, 1, 1])
    model = Model(Spelling(places, n, 1), 11, 4)
    spelling = np.exp(word_chances(words, np.zeros(3), np.zeros(3), model)) * 12 / 3
    known = np.exp(word_chances(words, customers, tables, model))
    assert known.sum() + 3 / 12 * (1 - spelling.sum()) == pytest.approx(1)
    assert -np.inf < word_chances(pa.array([b"q" * 5000], pa.binary()), np.zeros(1), np.zeros(1), model)[0] < -1000


def test_seats():
    customers = np.array([0, 1, 2, 50, 5000] * 200)
    tables = seat(customers, np.full(len(customers), 0.8), np.random.default_rng(0))
    assert (tables[customers == 0] == 0).all() and (tables[customers == 1] == 1).all() and (tables <= customers).all()
    # exact mean of two customers: the second one opens a table with chance 0.8 / 1.3
    assert tables[customers == 2].mean() == pytest.approx(1 + 0.8 / 1.3, abs=0.12)
    # three customers: one, two and three tables weigh 0.75 * 0.8, 1.5 * 0.8 ** 2 and 0.8 ** 3
    drawn = seat(np.full(200_000, 3), np.full(200_000, 0.8), np.random.default_rng(0))
    assert np.bincount(drawn)[1:] / len(drawn) == pytest.approx([0.2896, 0.4633, 0.2471], abs=0.005)


def test_the_word_before_counts(spark):
    """Invented texts: a passage that many texts share is known in its order only."""
    passage = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(passage)) for i in range(50)] + [(50, " ".join(passage)), (51, " ".join(passage[::2] + passage[1::2]))]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 50).collect()}
    assert got[50] > -5 and got[51] < got[50] - 40


def test_shares_do_not_matter(spark, data_root, monkeypatch):
    """Counts of pairs are exact: a pair seen once has half a customer left, however texts and pairs are cut."""
    documents = read_table(spark, f"{data_root}/sf0.001", "documents")
    learn = lambda: {r.doc_id: r.score for r in score_texts(documents, F.col("doc_id") % 5 == 0).collect()}
    whole = learn()
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(language_model, "SHARE_TOKENS", 5_000)
    cut = learn()
    assert whole.keys() == cut.keys()
    assert all(cut[i] == pytest.approx(s, rel=0.03, abs=3) for i, s in whole.items())


def test_odd_rows(spark):
    rows = [(1, "a b"), (2, None), (2, None), (None, "a  A\x0b\x85"), (3, "x " * 50_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit(1))
    got = score_texts(documents, F.col("doc_id").eqNullSafe(3)).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3, 4, 50_001] and all(r.score < 0 for r in got)
    assert score_texts(documents.limit(0), F.lit(False)).count() == 0
    assert {r.n_known for r in score_texts(documents, F.lit(True)).collect()} == {0}


def test_disk_holds_only_what_scores_are_read_from(spark):
    """Tables of earlier steps are gone, and the scores can be read again."""
    documents = spark.createDataFrame([(i, f"a b{i % 7} c a") for i in range(50)], "doc_id long, text string")
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).parent / "vitalspark/language_model"
    before = set(root.glob("*"))
    scores = score_texts(documents, F.col("doc_id") % 5 == 0)
    (folder,) = set(root.glob("*")) - before
    assert {p.name for p in folder.iterdir()} == {"blocks", "named", "answers"}
    assert sorted(scores.collect()) == sorted(scores.collect())
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
