"""Training and applying MLlib classifiers on top of the fitted feature pipeline.

A trained model is one `PipelineModel`: the fitted feature stages followed by the fitted
classifier, so saving, loading and scoring need nothing but MLlib.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.features import FEATURES, vector_width

# Hyperparameters of the three model families.
LOGREG_PARAMS = {"maxIter": 10, "regParam": 0.01}
FOREST_PARAMS = {"numTrees": 20, "maxDepth": 8, "seed": 42, "impurity": "gini", "bootstrap": True}
MLP_HIDDEN = [15, 10]
MLP_PARAMS = {"maxIter": 100, "seed": 42}

KINDS = ("logreg", "random_forest", "mlp")


def classifier(kind: str, width: int | None = None, label: str = "label", **overrides):
    """An unfitted classifier of the given family."""
    common = {"featuresCol": FEATURES, "labelCol": label}
    if kind == "logreg":
        return LogisticRegression(**common, **{**LOGREG_PARAMS, **overrides})
    if kind == "random_forest":
        return RandomForestClassifier(**common, **{**FOREST_PARAMS, **overrides})
    if kind == "mlp":
        if not width:
            raise ValueError("the network input width must come from the fitted feature layout")
        params = {**MLP_PARAMS, **overrides}
        return MultilayerPerceptronClassifier(**common, layers=[width, *MLP_HIDDEN, 2], **params)
    raise ValueError(f"unknown model kind {kind!r}")


def evenly_dealt(rows: DataFrame) -> DataFrame:
    """Rows in equal shares for all cores, or as they are when one task reads them all.

    Every pass of a solver waits for its largest share, and a table's files differ in size.
    """
    shares, cores = rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(-(-shares // cores) * cores) if shares > 1 else rows


@contextmanager
def _encoded(features: PipelineModel, train: DataFrame, label: str) -> Iterator[DataFrame]:
    """Encoded training rows, kept while classifiers are fitted, so that the feature stages run
    once for all models.

    They are kept on disk: classifiers read them a few times only, and iterate over a copy of
    their own, which needs the memory.
    """
    rows = features.transform(evenly_dealt(train))
    rows = rows.select(FEATURES, F.col(label).cast("double").alias(label)).persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def fit_on_features(
    features: PipelineModel, train: DataFrame, kinds: list[str], label: str = "label", **overrides
) -> dict[str, PipelineModel]:
    """Fit classifiers of each kind on one set of encoded training rows."""
    with _encoded(features, train, label) as rows:
        width = vector_width(rows)
        models = {kind: classifier(kind, width, label, **overrides.get(kind, {})).fit(rows) for kind in kinds}
    return {kind: PipelineModel(stages=[*features.stages, model]) for kind, model in models.items()}


def fit_settings(
    features: PipelineModel, train: DataFrame, settings: dict[str, dict], kind: str = "logreg", label: str = "label"
) -> dict[str, PipelineModel]:
    """Fit one kind of classifier with each named set of parameters on the same encoded rows."""
    with _encoded(features, train, label) as rows:
        width = vector_width(rows)
        models = {name: classifier(kind, width, label, **params).fit(rows) for name, params in settings.items()}
    return {name: PipelineModel(stages=[*features.stages, model]) for name, model in models.items()}


def score(model: PipelineModel, df: DataFrame, keep: list[str], argmax: bool = False) -> DataFrame:
    """Apply a trained pipeline; keep the listed columns and add `score` and `prediction`.

    `score` is P(class 1). `prediction` is 1.0 when score > 0.5, or with `argmax` when
    P(class 1) > P(class 0), class 0 winning an exact tie.
    """
    out = model.transform(df)
    prob = vector_to_array(F.col("probability"))
    scored = out.select(*keep, prob[1].alias("score"), prob[0].alias("_p0"))
    pred = F.col("score") > F.col("_p0") if argmax else F.col("score") > 0.5
    return scored.select(*keep, "score", pred.cast("double").alias("prediction"))


def save(model: PipelineModel, path: str) -> str:
    """Write a trained pipeline to `path`, replacing any model saved there before."""
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def saved(model: PipelineModel, path: str) -> PipelineModel:
    """Save a trained pipeline to `path` and give the copy that the folder holds.

    A fitted classifier carries a summary of its training, and with it the session. Tasks can then
    not be sent its model if the session holds anything that cannot be serialized, such as an
    `Observation`. A loaded copy has no summary.
    """
    return load(save(model, path))
