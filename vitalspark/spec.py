"""The record schema and the roles of its fields.

One labelled record has 13 measurement fields and a label. Five fields are numeric
measurements; eight are small integer codes that are one-hot encoded. The label `output`
is 1 for the positive class.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 14 record fields in declared order (also the order of a conforming CSV header).
RECORD_FIELDS = [
    "age", "sex", "cp", "trtbps", "chol", "fbs", "restecg",
    "thalachh", "exng", "oldpeak", "slp", "caa", "thall", "output",
]

LABEL = "output"
FEATURE_FIELDS = [f for f in RECORD_FIELDS if f != LABEL]

# Numeric measurements, in the order they enter the scaled block of a feature vector.
NUMERIC_FIELDS = ["age", "trtbps", "chol", "thalachh", "oldpeak"]

# Code fields, in the order their one-hot blocks enter a feature vector.
CODE_FIELDS = ["sex", "cp", "fbs", "restecg", "slp", "exng", "caa", "thall"]

# Valid code range per code field, inclusive.
CODE_DOMAINS = {
    "sex": (0, 1),
    "cp": (0, 3),
    "fbs": (0, 1),
    "restecg": (0, 2),
    "slp": (0, 2),
    "exng": (0, 1),
    "caa": (0, 4),
    "thall": (0, 3),
}

# The only field stored as a double; every other record field is a 64-bit integer.
DOUBLE_FIELDS = {"oldpeak"}

RECORD_SCHEMA = T.StructType(
    [
        T.StructField(f, T.DoubleType() if f in DOUBLE_FIELDS else T.LongType(), True)
        for f in RECORD_FIELDS
    ]
)

# The same fields as text, the first step of decoding a message.
RECORD_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of a labelled table.

    The defaults describe the cardiac record; other tables pass their own lists.
    """

    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FIELDS))
    categorical: list[str] = field(default_factory=lambda: list(CODE_FIELDS))
    label: str = LABEL
    key: list[str] = field(default_factory=lambda: ["record_id"])
    domains: dict[str, tuple[int, int]] = field(default_factory=lambda: dict(CODE_DOMAINS))

    @property
    def features(self) -> list[str]:
        return list(self.categorical) + list(self.numeric)


DEFAULT_SPEC = TableSpec()
NUMERIC_SPEC = TableSpec(categorical=[])

# The seed and train share of the keyed split used across jobs.
SPLIT_SEED = 42
TRAIN_PERCENT = 75
