import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.llm.toxicity import ALPHABET, DECAY, FRAGMENT, SPAN, ToxicityModel, fit_toxicity, padded, scored_toxicity, subsequences, toxicity_score
from vitalspark.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    rows = scored_toxicity(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").where("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic]
    assert np.mean(caught) > 0.8
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.02


def test_kernel_counts_gapped_subsequences():
    fragment = np.frombuffer(b"An id--iot did", dtype=np.uint8)
    numbers, weights = subsequences(padded(fragment)[None, 1 : FRAGMENT + 1])
    symbols, want = padded(fragment)[1 : FRAGMENT + 1], {}
    for i, j, k in combinations(range(FRAGMENT), 3):
        if k - i < SPAN:
            number = int((symbols[i] * ALPHABET + symbols[j]) * ALPHABET + symbols[k])
            want[number] = want.get(number, 0) + DECAY ** (k - i - 2)
    got = {}
    for n, w in zip(numbers[0].tolist(), weights[0].tolist(), strict=True):
        if n >= 0:
            got[n] = got.get(n, 0) + w
    scale = max(want.values()) / max(got.values())
    assert {k: v * scale for k, v in got.items()} == pytest.approx(want)


def test_fragment_scores_are_kernel_sums():
    rng = np.random.default_rng(0)
    model = ToxicityModel(np.arange(ALPHABET**3), rng.standard_normal(ALPHABET**3), 1.0, 0.0)
    symbols = padded(np.frombuffer(b"some words here, 12 of them", dtype=np.uint8))
    scores = model.scorer()(symbols)
    for at in range(0, 10):
        part, total = symbols[at : at + FRAGMENT], 0.0
        for i, j, k in combinations(range(FRAGMENT), 3):
            if k - i < SPAN and i <= FRAGMENT - SPAN:
                total += DECAY ** (k - i - 2) * model.weights[(part[i] * ALPHABET + part[j]) * ALPHABET + part[k]]
        assert scores[at] == pytest.approx(total, abs=1e-3)


def test_odd_rows(spark):
    """Invented texts; "zonk" stands for an insult, also with signs put in."""
    rng = random.Random(6)
    words = lambda n: [rng.choice("hello there some words of a plain text that go on with more and again oh".split()) for _ in range(n)]
    rows = [(i, " ".join([*words(rng.randrange(8)), *["zonk"] * (i % 3 == 0), *words(rng.randrange(8))]), int(i % 3 == 0)) for i in range(300)] + [(None, None, None), (301, None, 0), (302, "", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(documents.drop("toxic"), documents.drop("text"))
    texts = spark.createDataFrame([("oh zonk",), ("a zo-nk here",), ("hello there",), (None,), ("",), ("ab " * 50_000,)], "text string")
    scores = [r[0] for r in texts.select(toxicity_score(model, texts.text)).collect()]
    assert min(scores[:2]) > 0.5 > max(scores[2:])
    nothing = fit_toxicity(documents.limit(0), documents.select("doc_id", "toxic"))
    assert nothing is None and texts.select(toxicity_score(nothing, texts.text)).first()[0] == 0


def test_two_documents_teach_however_they_are_dealt(spark):
    """Invented texts under ids that put both, one or none of them into the part for probabilities."""
    split = spark.range(2, 60).select("id", (F.pmod(F.xxhash64(F.lit("taught"), "id"), F.lit(5)) > 0).alias("taught")).collect()
    taught, kept = ([r.id for r in split if r.taught is side][:2] for side in (True, False))
    for a, b in (taught, kept, (taught[0], kept[0]), (kept[0], taught[0])):
        documents = spark.createDataFrame([(a, "you zonk"), (b, "good morning")], "doc_id long, text string")
        model = fit_toxicity(documents, spark.createDataFrame([(a, 1), (b, 0)], "doc_id long, toxic int"))
        scores = {r[0]: r[1] for r in documents.select("doc_id", toxicity_score(model, documents.text)).collect()}
        assert scores[a] >= scores[b]
