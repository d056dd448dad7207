import random

import numpy as np
import pytest

from vitalspark.llm import mixing
from vitalspark.llm.mixing import domain_posteriors, fit_rates, mix_documents


def test_rates_reach_the_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(int(t), p.tolist()) for t, p in zip(rng.integers(0, 300, 500), rng.dirichlet([0.3] * 3, 500), strict=True)]
    table = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    for targets in ([50_000.0, 20_000.0, 90_000.0], [30_000.0, 30_000.0, 4_000.0]):
        got = fit_rates(table, targets).collect()
        assert min(r.rate for r in got) >= 0
        assert np.sum([np.array(r.posterior) * r.tokens * r.rate for r in got], axis=0) == pytest.approx(targets, rel=1e-4)


def test_mix_of_invented_languages(spark):
    rng = random.Random(1)
    spoken = {"x": "aba ubu oba".split(), "y": "kik tek kot".split()}
    rows = [(i, " ".join(rng.choices(spoken["x" if i % 4 else "y"], k=50)), "x" if i % 4 else "y") for i in range(400)]
    rows += [(400, None, "x"), (401, "", None), (401, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    labelled = documents.selectExpr("text", "tokens AS domain")
    got = {r.doc_id: r for r in mix_documents(documents, labelled, {"x": 1.0, "y": 1.0}).collect()}
    tokens = {d: sum(got[i].tokens * got[i].copies for i, _, lang in rows[:400] if lang == d) for d in "xy"}
    assert tokens["x"] >= 14_500 and tokens["y"] == pytest.approx(tokens["x"], rel=0.05)
    assert min(got[i].copies for i in range(400)) >= 0 and got[400].tokens == 0


def test_rare_domain_is_kept(spark, monkeypatch):
    """Invented languages, one of them in two rows of 3,002."""
    monkeypatch.setattr(mixing, "TRAINING_ROWS", 300)
    rng = random.Random(2)
    spoken = {"x": "aba ubu oba".split(), "y": "kik tek kot".split(), "z": "sso sse ssi".split()}
    rows = [(i, " ".join(rng.choices(spoken[d], k=30)), d) for i, d in enumerate(["x", "y"] * 1500 + ["z"] * 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    domains, scored = domain_posteriors(documents, documents)
    assert domains == ["x", "y", "z"]
    rare = {r.doc_id: r.posterior[2] for r in scored.collect()}
    assert min(rare[3000], rare[3001]) > 10 * max(rare[i] for i in range(3000))


def test_nothing_to_mix(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    labelled = spark.createDataFrame([], "text string, domain string")
    assert mix_documents(documents, labelled, {"x": 1.0}).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert mix_documents(one, labelled, {"x": 1.0}).first().rate == 0
    assert mix_documents(one, one.selectExpr("text", "'x' AS domain"), {"x": 1.0}).first().rate == 1


def test_missed_targets_are_told(spark):
    table = spark.createDataFrame([(10, [0.9, 0.1]), (10, [0.2, 0.8])], "tokens long, posterior array<double>")
    with pytest.warns(UserWarning, match="after 1 steps"):
        fit_rates(table, [30.0, 8.0], steps=1)
