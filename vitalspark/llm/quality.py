"""Document quality: Gaussian-kernel ridge scores of text statistics, calibrated to probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.words import Words, pieces
from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table

FOLDS = 4
WINDOW = 256
# groups of bytes whose shares describe a text; all other bytes are the last group
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\t\n\x0b\x0c\r", b".", b",", b"!?",
          b"#$%&*@^~", b"|\\/_=+<>", b"'\"-:;()[]{}`", bytes(range(128, 256))]
N_STATISTICS = 2 * (len(GROUPS) + 1) + 5


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of N_STATISTICS numbers, about 0 to 1, for each text of a binary column.

    Square roots of the shares of byte groups, in the whole text and at their most in any stretch of
    WINDOW bytes; length, number of words and their mean length; shares of distinct words and lines.
    """
    group_of = np.full(256, len(GROUPS), dtype=np.int64)
    for i, group in enumerate(GROUPS):
        group_of[list(group)] = i
    n_groups, tokens, lines, out = len(GROUPS) + 1, Words(), Words(b"\n\r"), []
    for _, data, bounds in pieces(texts):
        words, starts = tokens.hashes(data, bounds)
        rows, row_starts = lines.hashes(data, bounds)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            size, n = max(1, b - a), starts[i + 1] - starts[i]
            stretches = -(-size // WINDOW)
            counts = np.bincount(group_of[data[a:b]] + np.arange(b - a) // WINDOW * n_groups, minlength=stretches * n_groups).reshape(-1, n_groups)
            most = (counts / np.maximum(WINDOW // 2, counts.sum(axis=1, keepdims=True))).max(axis=0)
            distinct = len(np.unique(words[starts[i] : starts[i + 1]])) / max(1, n)
            n_rows = row_starts[i + 1] - row_starts[i]
            repeated = len(np.unique(rows[row_starts[i] : row_starts[i + 1]])) / max(1, n_rows)
            out.append([*np.sqrt(counts.sum(axis=0) / size), *np.sqrt(most), np.log1p(b - a) / 12, np.log1p(n) / 10, min(1, (b - a) / max(1, n) / 20), distinct, repeated])
    return np.array(out, dtype=np.float64).reshape(-1, N_STATISTICS)


class QualityModel(NamedTuple):
    """Random Fourier features (planes, phases), their ridge weights, and points of the calibration."""

    planes: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos(statistics @ self.planes + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.calibrated)


def isotonic(x: np.ndarray, total: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the rising means of `total / n` along sorted `x`, at the pools' centres."""
    pools: list[list[float]] = []
    for row in zip(x * n, total, n, strict=True):
        pools.append(list(row))
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    sums = np.array(pools).reshape(-1, 3)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def with_statistics(texts: DataFrame) -> DataFrame:
    """(id, text) to (id, statistics)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["id"], pa.array(list(text_statistics(batch["text"])), pa.list_(pa.float64()))], names=["id", "statistics"])

    return texts.select("id", F.col("text").cast("binary")).mapInArrow(describe, "id long, statistics array<double>")


def fit_quality(rows: DataFrame, *, n_features: int = 256, width: float = 0.7, ridge: float = 1e-3, seed: int = 3) -> QualityModel:
    """Fit on all `rows` (id, statistics, label 0 or 1); rows with a null among them are left out.

    Each partition sums its part of the normal equations, for FOLDS parts of the rows, and the sums
    are added up in a tree. Each part is also scored by the weights of the others; those scores, in
    steps of 0.001, give the calibration. Without labels every score is 0.5.
    """
    rng = np.random.default_rng(seed)
    empty = QualityModel(rng.standard_normal((N_STATISTICS, n_features)) / width, rng.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5))
    rows = rows.dropna().select("statistics", F.col("label").cast("double"), F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(FOLDS)).cast("int").alias("fold"))
    size = n_features + 2

    def matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(batch["statistics"].to_pylist()).reshape(-1, N_STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size))
        for batch in batches:
            x = np.hstack([empty.features(matrix(batch)), batch["label"].to_numpy()[:, None]])
            for fold in range(FOLDS):
                part = x[batch["fold"].to_numpy() == fold]
                total[fold] += part.T @ part
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = rows.mapInArrow(sums, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]).reshape(FOLDS, size, size))
    total = parts.treeReduce(np.add) if parts.getNumPartitions() else np.zeros((FOLDS, size, size))
    if not total[:, -2, -2].sum():
        return empty

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(equations[:-1, :-1] + ridge * (1 + equations[-2, -2] / 1000) * np.eye(size - 1), equations[:-1, -1])

    others = np.array([solve(total.sum(axis=0) - total[fold]) for fold in range(FOLDS)])

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (empty.features(matrix(batch)) * others[batch["fold"].to_numpy()]).sum(axis=1)
            yield pa.record_batch([pa.array(np.round(np.clip(raw, -1, 2), 3)), batch["label"]], names=["raw", "label"])

    steps = rows.mapInArrow(left_out, "raw double, label double").groupBy("raw").agg(F.sum("label").alias("total"), F.count("*").alias("n")).toPandas().sort_values("raw")
    raw, calibrated = isotonic(*(steps[c].to_numpy(dtype=np.float64) for c in ("raw", "total", "n")))
    return empty._replace(weights=solve(total.sum(axis=0)), raw=raw, calibrated=calibrated)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability of good quality of a text; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_statistics(pa.array(texts, pa.binary()))))

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def fit_on_labels(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> tuple[QualityModel, DataFrame]:
    """A model of all labelled documents, and the written statistics (id, statistics) of all documents.

    Only the text is used. Labels without a document are ignored; a document with several rows or
    labels counts once for each pair.
    """
    texts = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    described = materialize(with_statistics(texts), run_folder(documents.sparkSession, "statistics"))
    known = labels.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").alias("label"))
    return fit_quality(described.join(known, "id")), described


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training: its id's CRC-32 leaves the remainder `part`."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))


def scored_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 3, 1))
    model, described = fit_on_labels(read_table(spark, tables_dir, "documents"), labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["id"], pa.array(model.score(np.array(batch["statistics"].to_pylist()).reshape(-1, N_STATISTICS)))], names=["doc_id", "score"])

    scored = described.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
