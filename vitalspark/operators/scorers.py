"""Saved logistic scorers described by two tables, applied without MLlib.

`scorer_models` holds one row per scorer (intercept, threshold, kind); `scorer_slots` one row
per input slot (source field, one-hot code and level count, or numeric training range, and a
weight). The parameters are read once and enter the plan as one constant array, so any number
of scorers runs in a single pass over the records.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.spec import FEATURE_FIELDS

_PARAMETERS = (
    "array<struct<model_id: bigint, intercept: double, threshold: double, "
    "slots: array<struct<field: int, code: double, levels: double, lo: double, hi: double, weight: double>>>>"
)


@dataclass(frozen=True)
class Slot:
    slot: int
    source: str
    code: int | None
    levels: int | None
    lo: float | None
    hi: float | None
    weight: float


@dataclass(frozen=True)
class Scorer:
    model_id: int
    kind: str
    intercept: float
    threshold: float
    slots: tuple[Slot, ...]


def load_scorers(models: DataFrame, slots: DataFrame) -> list[Scorer]:
    """Read every scorer's parameters once, in slot order. Their number depends on the models
    saved, not on the records to score."""
    by_model: dict[int, list[Slot]] = {}
    columns = ["model_id", "slot", "source", "code", "levels", "lo", "hi", "weight"]
    for r in slots.select(*columns).dropDuplicates(["model_id", "slot"]).collect():
        by_model.setdefault(r.model_id, []).append(Slot(*r[1:]))
    return [
        Scorer(*m, tuple(sorted(by_model.get(m.model_id, []), key=lambda s: s.slot)))
        for m in sorted(models.select("model_id", "kind", "intercept", "threshold").collect())
    ]


def default_scorer(scorers: list[Scorer], kind: str = "logreg_numeric") -> Scorer:
    """The scorer of the given kind with the smallest model_id."""
    matching = [s for s in scorers if s.kind == kind]
    if not matching:
        raise ValueError(f"no scorer of kind {kind!r}")
    return min(matching, key=lambda s: s.model_id)


def _parameters(scorers: list[Scorer]) -> Column:
    """The scorers as a constant array; a slot names its field by place in FEATURE_FIELDS."""
    rows = [
        {
            "model_id": s.model_id, "intercept": s.intercept, "threshold": s.threshold,
            "slots": [
                {"field": FEATURE_FIELDS.index(x.source) + 1, "code": x.code, "levels": x.levels,
                 "lo": x.lo, "hi": x.hi, "weight": x.weight}
                for x in s.slots
            ],
        }
        for s in scorers
    ]
    return F.from_json(F.lit(json.dumps(rows)), _PARAMETERS)


def _usable(slot: Column, v: Column) -> Column:
    """Present, not NaN and, for a code slot, one of the levels; never without a level count."""
    known = slot["code"].isNull() | F.coalesce(v.between(0, slot["levels"] - 1), F.lit(False))
    return v.isNotNull() & ~F.isnan(v) & known


def _slot_value(slot: Column, v: Column) -> Column:
    """One-hot or scaled value of a slot; NULL when a numeric slot's training range is unknown."""
    scaled = F.when(slot["hi"] == slot["lo"], F.lit(0.5)).otherwise((v - slot["lo"]) / (slot["hi"] - slot["lo"]))
    return F.when(slot["code"].isNotNull(), (v == slot["code"]).cast("double")).otherwise(scaled)


def score_with(df: DataFrame, scorers: list[Scorer], keep: list[str]) -> DataFrame:
    """model_id, the kept columns, score and prediction for every scorable (row, scorer).

    A row is scorable when every field that feeds the scorer's slots is usable. A NULL score
    predicts 0.
    """
    values = F.array(*[F.col(f).cast("double") for f in FEATURE_FIELDS])

    def scored(m: Column, values: Column) -> Column:
        usable = F.forall(m["slots"], lambda s: _usable(s, F.element_at(values, s["field"])))
        margin = F.aggregate(
            m["slots"], m["intercept"],
            lambda total, s: total + s["weight"] * _slot_value(s, F.element_at(values, s["field"])),
        )
        score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        return F.when(usable, F.struct(m["model_id"].alias("model_id"), score.alias("score"), m["threshold"].alias("_threshold")))

    # As the element of an array the values are a variable, made once for a row and not for each slot.
    scores = F.transform(F.array(values), lambda v: F.transform(_parameters(scorers), lambda m: scored(m, v)))[0]
    out = df.select(*keep, F.inline(F.array_compact(scores)))
    prediction = F.when(F.col("score") > F.col("_threshold"), F.lit(1.0)).otherwise(F.lit(0.0))
    return out.select("model_id", *keep, "score", prediction.alias("prediction"))


def scorable(scorer: Scorer) -> Column:
    """Whether a row has every field that feeds the scorer's slots in usable form."""
    values = F.array(*[F.col(f).cast("double") for f in FEATURE_FIELDS])
    slots = F.element_at(_parameters([scorer]), 1)["slots"]
    return F.forall(slots, lambda s: _usable(s, F.element_at(values, s["field"])))


def usable_fields(scorer: Scorer) -> dict[str, Column]:
    """Whether a row has each field that feeds the scorer's slots in usable form, by field."""
    values = F.array(*[F.col(f).cast("double") for f in FEATURE_FIELDS])
    slots = F.element_at(_parameters([scorer]), 1)["slots"]

    def usable(field: str) -> Column:
        place = FEATURE_FIELDS.index(field) + 1
        return F.forall(slots, lambda s: (s["field"] != place) | _usable(s, F.element_at(values, place)))

    return {f: usable(f) for f in sorted({s.source for s in scorer.slots})}


def unknown_levels(scorer: Scorer) -> Column:
    """'F:level' for every present code field F whose value is not among the scorer's levels."""
    levels = {s.source: s.levels for s in scorer.slots if s.code is not None}
    return F.array_compact(F.array(*[
        F.when(F.col(f).isNotNull() & ~F.coalesce(F.col(f).between(0, F.lit(n).cast("bigint") - 1), F.lit(False)), F.lit(f"{f}:level"))
        for f, n in sorted(levels.items())
    ]).cast("array<string>"))


def export_logistic(
    spark, model, model_id: int, kind: str, spec=None, threshold: float = 0.5
) -> tuple[DataFrame, DataFrame]:
    """The scorer_models and scorer_slots rows of a trained logistic pipeline.

    Slots follow the pipeline's own layout: one per code below each field's level count,
    then the min-max scaled numerics with their training range, each with its coefficient.
    Scoring with these rows reproduces the pipeline's class-1 probability.
    """
    from pyspark.ml.classification import LogisticRegressionModel

    from vitalspark.operators.features import feature_stats, layout_rows
    from vitalspark.spec import DEFAULT_SPEC

    spec = spec or DEFAULT_SPEC
    lr = [s for s in model.stages if isinstance(s, LogisticRegressionModel)][-1]
    stats = feature_stats(model, spec)
    weights = [float(w) for w in lr.coefficients.toArray()]
    levels = dict(zip(stats.categorical, stats.levels))
    ranges = {f: (lo, hi) for f, lo, hi in zip(stats.numeric, stats.lo, stats.hi)}
    slot_rows = []
    for slot, field, code, _ in layout_rows(stats):
        if code is None:
            lo, hi = ranges[field]
            slot_rows.append((model_id, slot, field, None, None, lo, hi, weights[slot]))
        else:
            slot_rows.append((model_id, slot, field, code, levels[field], None, None, weights[slot]))
    models = spark.createDataFrame(
        [(model_id, kind, float(lr.intercept), threshold)],
        "model_id bigint, kind string, intercept double, threshold double",
    )
    slots = spark.createDataFrame(
        slot_rows,
        "model_id bigint, slot int, source string, code bigint, levels bigint, lo double, hi double, weight double",
    )
    return models, slots
