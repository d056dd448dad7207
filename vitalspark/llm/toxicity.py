"""Toxic text: a support vector machine with a gapped-subsequence string kernel and Nyström landmarks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.quality import held_out
from vitalspark.llm.words import WHITE_SPACE, mix, pieces
from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table

TRAINING_DOCUMENTS = 12_000
FRAGMENT = 14
SPAN = 6
DECAY = 0.6
GRAM = 5
SLOTS = 1 << 20
LANDMARKS = 256
PER_TEXT = 4
ROUNDS = 3

# letters without case, digits and non-ASCII bytes as they are; white space and the rest are one symbol each
SYMBOLS = np.full(256, 1, dtype=np.int32)
SYMBOLS[list(WHITE_SPACE)] = 0
SYMBOLS[97:123] = SYMBOLS[65:91] = np.arange(2, 28)
SYMBOLS[48:58] = np.arange(28, 38)
SYMBOLS[128:256] = np.arange(38, 166)
ALPHABET = 166
GAPS = [(i, j, DECAY ** (j - 2)) for i, j in combinations(range(1, SPAN), 2)]


def padded(text: np.ndarray) -> np.ndarray:
    """Symbols of a text with white space around it."""
    return np.concatenate([[0], SYMBOLS[text], np.zeros(FRAGMENT + SPAN, dtype=np.int32)])


def triples(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """All subsequences of three symbols within SPAN, as numbers at their first symbol, with their weights."""
    n = symbols.shape[-1] - SPAN
    first = symbols[..., :n] * (ALPHABET * ALPHABET)
    for i, j, weight in GAPS:
        yield first + symbols[..., i : n + i] * ALPHABET + symbols[..., j : n + j], weight


def subsequences(fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Triples of each fragment and their weights at length 1: the kernel's features."""
    symbols = np.hstack([fragments, np.full((len(fragments), SPAN), -1)])
    found = [(np.where((symbols[:, i : FRAGMENT + i] >= 0) & (symbols[:, j : FRAGMENT + j] >= 0), t, -1), w) for (i, j, _), (t, w) in zip(GAPS, triples(symbols), strict=True)]
    numbers, weights = np.hstack([t for t, _ in found]), np.hstack([np.where(t >= 0, w, 0.0) for t, w in found])
    return numbers, weights / np.sqrt((weights**2).sum(axis=1, keepdims=True))


class ToxicityModel(NamedTuple):
    """Weight of each triple, and slope and offset from a text's highest fragment to a probability."""

    numbers: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Scores of all fragments of a text, by where they start: sums of the weights of their triples."""
        table = np.zeros(ALPHABET**3, dtype=np.float32)
        table[self.numbers] = self.weights

        def score(symbols: np.ndarray) -> np.ndarray:
            at = np.zeros(len(symbols) - SPAN)
            for numbers, weight in triples(symbols):
                at += table[numbers] * weight
            sums = np.concatenate([[0.0], np.cumsum(at)])
            inside = FRAGMENT - SPAN + 1
            return sums[inside:] - sums[:-inside]

        return score

    def probability(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * highest + self.offset, -30, 30)))


def grams(symbols: np.ndarray) -> np.ndarray:
    """A slot for each run of GRAM symbols."""
    hashed = np.zeros(len(symbols) - GRAM + 1, dtype=np.uint64)
    for i in range(GRAM):
        hashed = hashed * np.uint64(ALPHABET) + symbols[i : len(hashed) + i].astype(np.uint64)
    return (mix(hashed) % np.uint64(SLOTS)).astype(np.int64)


def texts_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, data, bounds in pieces(batch["text"]):
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield padded(data[a:b])


def telling_grams(sample: DataFrame) -> np.ndarray:
    """For each slot, how much likelier it is in toxic texts, as a logarithm; 0 if too few have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, SLOTS), dtype=np.int32)
        for batch in batches:
            for symbols, toxic in zip(texts_of(batch), batch["label"].to_pylist(), strict=True):
                seen[toxic, np.unique(grams(symbols))] += 1
        yield pa.record_batch([pa.array([seen.tobytes()], pa.binary())], names=["seen"])

    parts = sample.coalesce(16).mapInArrow(count, "seen binary").rdd.map(lambda r: np.frombuffer(r["seen"], dtype=np.int32).reshape(2, SLOTS))
    clean, toxic = parts.treeReduce(np.add)
    texts = sample.groupBy("label").count().collect()
    n = {r["label"]: r["count"] for r in texts}
    odds = np.log((toxic + 0.5) / (n.get(1, 0) + 1)) - np.log((clean + 0.5) / (n.get(0, 0) + 1))
    # many toxic texts count for more than a high ratio in few
    return np.where((toxic >= 3) & (odds > 1), odds * np.log1p(toxic), 0).astype(np.float32)


def highest_fragments(sample: DataFrame, scorer: Callable[[], Callable[[np.ndarray], np.ndarray]], n: int) -> pd.DataFrame:
    """The n highest fragments of each text that do not overlap: label, taught, place, score, fragment."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for batch in batches:
            out = []
            for symbols, label, taught in zip(texts_of(batch), batch["label"].to_pylist(), batch["taught"].to_pylist(), strict=True):
                at = score(symbols)[: max(1, len(symbols) - FRAGMENT - SPAN)].copy()
                for place in range(n):
                    best = int(at.argmax())
                    if at[best] == -np.inf:
                        break
                    out.append((label, taught, place, float(at[best]), symbols[best : best + FRAGMENT].astype(np.uint8).tobytes()))
                    at[max(0, best - FRAGMENT) : best + FRAGMENT] = -np.inf
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names=["label", "taught", "place", "score", "fragment"])

    return sample.mapInArrow(pick, "label long, taught boolean, place long, score double, fragment binary").toPandas()


def train_machine(fragments: np.ndarray, labels: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A linear machine with squared hinge loss on Nyström features, as weights of triples."""
    numbers, weights = subsequences(landmarks)
    known = np.unique(numbers[numbers >= 0])
    table = np.zeros((len(known) + 1, len(landmarks)), dtype=np.float32)
    column = np.broadcast_to(np.arange(len(landmarks))[:, None], numbers.shape)
    np.add.at(table, (np.where(numbers >= 0, np.searchsorted(known, numbers), len(known)), column), weights)

    def kernel(rows: np.ndarray) -> np.ndarray:
        numbers, weights = subsequences(rows)
        at = np.minimum(np.searchsorted(known, numbers), len(known) - 1)
        return np.einsum("nt,ntl->nl", np.where(known[at] == numbers, weights, 0).astype(np.float32), table[at], optimize=True).astype(np.float64)

    parts = lambda n: (slice(i, i + 200) for i in range(0, n, 200))  # bounds the memory of a step
    values, vectors = np.linalg.eigh(np.vstack([kernel(landmarks[part]) for part in parts(len(landmarks))]))
    kept = values > 1e-4 * values.max()
    nystroem = vectors[:, kept] / np.sqrt(values[kept])
    x = np.ones((len(fragments), nystroem.shape[1] + 1))
    for part in parts(len(x)):
        x[part, :-1] = kernel(fragments[part]) @ nystroem
    y, w = np.where(labels, 1.0, -1.0), np.zeros(x.shape[1])
    cost = np.where(labels, len(labels) / max(1, labels.sum()), len(labels) / max(1, (~labels).sum())) / len(labels)
    for _ in range(25):  # Newton steps
        left, right = 1e-3 * np.eye(len(w)), np.zeros(len(w))
        for part in parts(len(x)):
            pull = np.where(y[part] * (x[part] @ w) < 1, cost[part], 0.0)
            left += (x[part] * pull[:, None]).T @ x[part]
            right += x[part].T @ (pull * y[part])
        w = np.linalg.solve(left, right)
    return known, table[:-1] @ (nystroem @ w[:-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel | None:
    """Learn from about TRAINING_DOCUMENTS labelled documents, picked by hash; None unless both labels occur.

    The sentences to learn from are fragments of FRAGMENT bytes: of toxic texts the one that tells
    most, of others their PER_TEXT most misleading ones. At first, runs of GRAM symbols that are
    frequent in toxic texts alone find them, then the machine itself, in ROUNDS rounds. A fifth of
    the documents only turns the highest score of a text into a probability; if the rest lacks a
    label, all documents do both. A document without a label, or a null one, teaches nothing; a null
    text counts as empty, and each row of a repeated id teaches.
    """
    known = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label")).where("id is not null and label in (0, 1)")
    share = TRAINING_DOCUMENTS / max(1, known.count())
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30))
    picked = known.where(draw < share * (1 << 30))
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("binary").alias("text"))
    # at most about TRAINING_DOCUMENTS ids
    sample = materialize(texts.join(F.broadcast(picked), "id").select("text", "label", (F.pmod(F.xxhash64(F.lit("taught"), "id"), F.lit(5)) > 0).alias("taught")), run_folder(documents.sparkSession, "sample"))
    if sample.select("label").distinct().count() < 2:
        return None
    if sample.where("taught").select("label").distinct().count() < 2:
        sample = sample.withColumn("taught", F.lit(True))
    telling = documents.sparkSession.sparkContext.broadcast(telling_grams(sample.where("taught")))

    def by_grams() -> Callable[[np.ndarray], np.ndarray]:
        def score(symbols: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0.0], np.cumsum(telling.value[grams(symbols)])])
            inside = FRAGMENT - GRAM + 1
            return sums[inside:] - sums[:-inside]

        return score

    rng, scorer, model = np.random.default_rng(1), by_grams, None
    for turn in range(ROUNDS):
        found = highest_fragments(sample.where("taught"), scorer, PER_TEXT)
        use = found[(found.label == 0) | (found.place == 0) | ((turn == 0) & (found.score > 0))]
        fragments = np.frombuffer(b"".join(use.fragment), dtype=np.uint8).reshape(-1, FRAGMENT).astype(np.int32)
        toxic = use.label.to_numpy() == 1
        landmarks = np.vstack([rng.permutation(np.unique(fragments[side], axis=0))[:n] for side, n in ((toxic, LANDMARKS * 3 // 4), (~toxic, LANDMARKS // 4))])
        model = ToxicityModel(*train_machine(fragments, toxic, landmarks), 1.0, 0.0)
        scorer = model.scorer
    final = highest_fragments(sample, scorer, 1)
    final = final if final[~final.taught].label.nunique() < 2 else final[~final.taught]
    slope, offset = logistic(final.score.to_numpy(), final.label.to_numpy())
    return model._replace(slope=slope, offset=offset)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope, at least 0, and offset of a logistic curve, by Newton steps with a small penalty."""
    scale, middle = x.std() or 1.0, x.mean()
    rows, w = np.column_stack([(x - middle) / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        w += np.linalg.solve((rows * (p * (1 - p) + 1e-9)[:, None]).T @ rows + 0.05 * np.eye(2), rows.T @ (y - p) - 0.05 * w)
    slope = max(0.0, float(w[0] / scale))
    return slope, float(w[1] - slope * middle)


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """The probability that a text is toxic, from its highest fragment; 0 without a model. Null counts as empty."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fragments = model.scorer()
        for texts in columns:
            batch = pa.record_batch([pa.array(texts, pa.binary())], names=["text"])
            yield pd.Series(model.probability(np.array([fragments(s)[: max(1, len(s) - FRAGMENT - SPAN)].max() for s in texts_of(batch)])))

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def scored_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0)))
    scored = documents.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
