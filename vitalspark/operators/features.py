"""Feature vectors: min-max scaled numerics and one-hot codes, as a fitted MLlib pipeline.

The feature stages are fitted on training rows only and kept as a stock `PipelineModel`, so
they are saved, loaded and applied like any MLlib model, in batch and on streams. The full
vector holds, for each code field in order, one slot per code below the field's largest
training code (the largest encodes as all zeros), then the scaled numerics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, MinMaxScalerModel, OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.spec import DEFAULT_SPEC, TableSpec

FEATURES = "features"


def _ohe_col(c: str) -> str:
    return f"_{c}_onehot"


def feature_stages(spec: TableSpec = DEFAULT_SPEC, output: str = FEATURES) -> list:
    """Unfitted stages: assemble numerics, scale them to [0, 1], one-hot codes, assemble all."""
    stages = [
        VectorAssembler(inputCols=list(spec.numeric), outputCol="_numeric", handleInvalid="error"),
        MinMaxScaler(inputCol="_numeric", outputCol="_scaled"),
    ]
    if spec.categorical:
        stages.append(
            OneHotEncoder(
                inputCols=list(spec.categorical),
                outputCols=[_ohe_col(c) for c in spec.categorical],
                dropLast=True,
                handleInvalid="error",
            )
        )
    stages.append(
        VectorAssembler(inputCols=[_ohe_col(c) for c in spec.categorical] + ["_scaled"], outputCol=output)
    )
    return stages


def fit_features(train: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> PipelineModel:
    """Fit the feature statistics (scaling range, code levels) on training rows."""
    return Pipeline(stages=feature_stages(spec)).fit(train)


def _stage(model: PipelineModel, kind: type):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    return None


@dataclass(frozen=True)
class FeatureStats:
    numeric: list[str]
    lo: list[float]
    hi: list[float]
    categorical: list[str]
    levels: list[int]

    @property
    def width(self) -> int:
        return sum(n - 1 for n in self.levels) + len(self.numeric)


def feature_stats(model: PipelineModel, spec: TableSpec = DEFAULT_SPEC) -> FeatureStats:
    """Read the fitted statistics back from a feature pipeline."""
    scaler: MinMaxScalerModel = _stage(model, MinMaxScalerModel)
    ohe: OneHotEncoderModel | None = _stage(model, OneHotEncoderModel)
    levels = list(ohe.categorySizes) if ohe is not None else []
    return FeatureStats(
        list(spec.numeric),
        [float(x) for x in scaler.originalMin.toArray()],
        [float(x) for x in scaler.originalMax.toArray()],
        list(spec.categorical),
        [int(n) for n in levels],
    )


def layout_rows(stats: FeatureStats) -> list[tuple]:
    """(slot, field, code, name) for every slot of the full vector, in slot order."""
    rows, slot = [], 0
    for field, n in zip(stats.categorical, stats.levels):
        for code in range(n - 1):
            rows.append((slot, field, code, f"{field}={code}"))
            slot += 1
    for field in stats.numeric:
        rows.append((slot, field, None, field))
        slot += 1
    return rows


def within_levels(df: DataFrame, stats: FeatureStats) -> DataFrame:
    """Keep rows whose every code is below its learned level count (encodable rows)."""
    cond = F.lit(True)
    for field, n in zip(stats.categorical, stats.levels):
        cond = cond & (F.col(field) < n)
    return df.filter(cond)


def vector_width(df: DataFrame, column: str = FEATURES) -> int:
    """Width of an assembled vector column, from the ML attribute metadata."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    return int(meta.get("num_attrs", 0))


def as_array(column: str) -> "F.Column":
    return vector_to_array(F.col(column))


def one_hot_rows(encoded: DataFrame, key: str, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per record and code field with the field's one-hot vector as an array."""
    parts = [F.struct(F.lit(c).alias("field"), as_array(_ohe_col(c)).alias("vector")) for c in spec.categorical]
    return encoded.select(key, F.inline(F.array(*parts)))
