"""Document rates that bring a corpus to target shares of tokens for each domain."""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table

TRAINING_ROWS, DOMAIN_TEXTS = 20_000, 200
FEATURES = 4096
STEPS_AT_ONCE = 8


def domain_posteriors(texts: DataFrame, labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """The domains, and for each row of `texts` (id, text, ...) also `tokens` and `posterior`.

    A logistic regression on the shares of hashed words learns from about TRAINING_ROWS rows, picked
    by hash, of `labelled` (text, domain), rows without either left out. A rare domain teaches with about
    DOMAIN_TEXTS different texts, or all it has, at a weight that keeps its share. `posterior` has one
    probability for each domain in order. Tokens are words between white space.
    """
    known = labelled.select("text", "domain").dropna()
    copies_of = known.groupBy("domain", F.xxhash64("text")).count()
    found = copies_of.groupBy("domain").agg(F.sum("count").alias("rows"), F.count("*").alias("texts")).sort("domain").collect()
    domains, share = [r.domain for r in found], min(1.0, TRAINING_ROWS / max(1, sum(r.rows for r in found)))
    words = RegexTokenizer(inputCol="text", outputCol="_words", pattern=r"[\x20\x09-\x0D]+")
    features = [HashingTF(inputCol="_words", outputCol="_counts", numFeatures=FEATURES), Normalizer(inputCol="_counts", outputCol="_features", p=1.0)]
    rows = texts.withColumn("text", F.coalesce("text", F.lit("")))
    if len(domains) > 1:
        shares = F.create_map(*(F.lit(x) for r in found for x in (r.domain, min(1.0, max(share, DOMAIN_TEXTS / r.texts)))))
        sample = known.withColumn("_share", shares[F.col("domain")]).withColumn("_weight", share / F.col("_share"))
        sample = sample.where(F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30)) < F.col("_share") * (1 << 30))
        model = Pipeline(stages=[
            words, *features, StringIndexer(inputCol="domain", outputCol="_label", stringOrderType="alphabetAsc"),
            LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", probabilityCol="_probability", maxIter=30, regParam=1e-5, standardization=False)]).fit(sample)
        for stage in (*model.stages[:3], model.stages[4]):
            rows = stage.transform(rows)
        posterior = vector_to_array("_probability")
    else:
        rows, posterior = words.transform(rows), F.array(*(F.lit(1.0) for _ in domains))
    return domains, rows.select(*texts.columns, F.size("_words").cast("long").alias("tokens"), posterior.alias("posterior"))


def fit_rates(rows: DataFrame, targets: list[float], *, steps: int = 200, tolerance: float = 1e-5) -> DataFrame:
    """Add `rate`, at least 0, so that the sums of tokens * rate * posterior come close to `targets`.

    Projected gradient descent on the squared errors, each divided by the tokens that its domain has
    at rate 1. In that scale no step of length 1 overshoots. Each step is one aggregation over
    `rows`; the steps since the last written table are repeated in each row from their few numbers.
    Rates start alike, at the ratio of all targets to all tokens, and stop changing once each domain
    is within `tolerance` of its target, or after `steps`, with a
    warning that names the tokens reached. A domain without tokens stays without.
    """
    folder = run_folder(rows.sparkSession, "rates")
    domains = range(len(targets))
    sums = lambda rate: [F.coalesce(F.sum(F.col("tokens") * rate * F.col("posterior")[d]), F.lit(0.0)) for d in domains]
    mass = list(rows.agg(*sums(F.lit(1.0))).first()) if targets else []
    rows = rows.withColumn("rate", F.lit(sum(targets) / sum(mass) if sum(mass) else 0.0))
    taken: list[list[float]] = []

    def now() -> Column:
        rate = F.col("rate")
        if not taken:
            return rate
        moves = F.array(*(F.array(*map(F.lit, step)) for step in taken))
        along = lambda step: sum((F.col("posterior")[d] * step[d] for d in domains), F.lit(0.0))
        return F.aggregate(moves, rate, lambda r, step: F.greatest(F.lit(0.0), r - along(step)))

    for turn in range(steps + 1 if sum(mass) else 0):
        reached = list(rows.agg(*sums(now())).first())
        errors = [got - target for got, target in zip(reached, targets, strict=True)]
        if all(abs(e) <= tolerance * t or not m for e, t, m in zip(errors, targets, mass, strict=True)):
            break
        if turn == steps:
            warnings.warn(f"after {steps} steps the domains have {reached} tokens instead of {targets}", stacklevel=2)
            break
        taken.append([e / m if m else 0.0 for e, m in zip(errors, mass, strict=True)])
        if len(taken) == STEPS_AT_ONCE:
            rows, taken = materialize(rows.withColumn("rate", now()), f"{folder}/{turn}"), []
    return rows.withColumn("rate", now())


def copies(rate: Column, key: Column) -> Column:
    """Whole copies of a document: its rate, rounded up or down by a draw from its key."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit("copies"), key), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.floor(rate + draw).cast("int")


def mix_documents(documents: DataFrame, labelled: DataFrame, shares: dict[str, float], total: float | None = None,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rates and copies that give each domain its share of the expected tokens: doc_id, tokens, posterior, rate, copies.

    `labelled` (text, domain) teaches the domains, in whose order `posterior` is. `shares` are
    relative; a domain that is not named keeps nothing. `total` is the number of tokens to reach; by
    default the smallest at which no domain has to shrink, so the mix is reached by repeating
    documents. A null or empty document has no tokens; its rate follows its posterior. Each row has a
    rate of its own, and rows with equal ids round alike. Other columns are ignored.
    """
    texts = documents.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    domains, scored = domain_posteriors(texts, labelled)
    scored = materialize(scored.drop("text"), run_folder(documents.sparkSession, "posteriors"))
    wanted = [shares.get(d, 0.0) for d in domains]
    wanted = [w / sum(wanted) if sum(wanted) else 0.0 for w in wanted]
    if total is None and domains:
        mass = scored.agg(*(F.sum(F.col("tokens") * F.col("posterior")[d]) for d in range(len(domains)))).first()
        total = max(((m or 0.0) / w for m, w in zip(mass, wanted, strict=True) if w), default=0.0)
    rated = fit_rates(scored, [w * (total or 0.0) for w in wanted])
    return rated.select("doc_id", "tokens", "posterior", "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"))


LANGUAGE_SHARES = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def mixed_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates and copies of all documents that bring their languages to LANGUAGE_SHARES of the tokens."""
    documents = read_table(spark, tables_dir, "documents")
    return mix_documents(documents, documents.select("text", F.col("lang").alias("domain")), LANGUAGE_SHARES)
