"""Reading class scores out of probability arrays and ML vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_score(probability: Column) -> Column:
    """P(class 1): element 1 of a probability array; NULL when absent or too short."""
    return F.try_element_at(probability, F.lit(2))


def vector_positive_score(probability_vector: Column) -> Column:
    """P(class 1) from an MLlib probability vector."""
    return vector_to_array(probability_vector)[1]
