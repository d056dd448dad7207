"""Ranked search over documents with bit-sliced Bloom signatures.

Documents are indexed in blocks. Each row of a block's signature is a bitmap over its documents, and
a term's presence is the conjunction of a few rows: it may be claimed wrongly, but never missed. The
weights of the terms that are claimed give each document a bound that its score cannot exceed. All
documents whose bound reaches the score that a result needs are then scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalspark.llm.groups import likely_in
from vitalspark.llm.words import NOT_ALPHANUMERIC, Words, mix, pieces
from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table

HASHES = 3
BITS_PER_TERM = 16
BLOCK_BITS = 1 << 22
# A term that occurs 2, 4, 8, ... times is also entered under these levels, which tightens the bound.
LEVELS = 5
QUERY_BYTES = 60_000
PROBED = 4

INDEX = "n_docs int, doc_ids binary, lengths binary, rows int, slices binary, terms binary, counts binary"


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct terms of each text, as sorted hashes, and how often each occurs."""
    hashed = Words(NOT_ALPHANUMERIC)
    for _, data, bounds in pieces(texts):
        words, starts = hashed.hashes(data, bounds)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            yield np.unique(words[a:b], return_counts=True)


def signature_rows(terms: np.ndarray, level: int, rows: int) -> np.ndarray:
    """The HASHES rows (a power of two in all) that stand for each term at a level."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64)[:, None] + np.uint64(HASHES * level)
    return (mix(terms[None, :] + seeds * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(rows - 1)).astype(np.int64)


def _index_block(rows: int, held: list[tuple]) -> pa.RecordBatch:
    bits = np.zeros((rows, -(-len(held) // 8) * 8), dtype=bool)
    all_terms, all_counts = np.concatenate([t for _, t, _ in held]), np.concatenate([c for _, _, c in held])
    places = np.repeat(np.arange(len(held)), [len(t) for _, t, _ in held])
    for level in range(LEVELS):
        often = all_counts >= 2**level
        bits[signature_rows(all_terms[often], level, rows), places[often]] = True
    terms, counts = np.unique(all_terms, return_counts=True)
    lengths = np.array([c.sum() for _, _, c in held], dtype=np.int64)
    values = [len(held), np.array([i for i, _, _ in held], dtype=np.int64).tobytes(), lengths.tobytes(), rows,
              np.packbits(bits, axis=1).tobytes(), terms.tobytes(), counts.astype(np.int32).tobytes()]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=[c.split()[0] for c in INDEX.split(", ")])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (id, text) to blocks of documents with a like number of terms."""
    waiting: dict[int, list[tuple]] = {}
    for batch in batches:
        for doc_id, (terms, counts) in zip(batch["id"].to_pylist(), term_counts(batch["text"]), strict=True):
            if not len(terms):
                continue
            rows = 1 << (BITS_PER_TERM * len(terms) - 1).bit_length()
            held = waiting.setdefault(rows, [])
            held.append((doc_id, terms, counts))
            if len(held) * rows >= BLOCK_BITS:
                yield _index_block(rows, waiting.pop(rows))
    for rows, held in waiting.items():
        yield _index_block(rows, held)


def index_documents(documents: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the signatures of all documents with an id to `folder`, and read them back."""
    rows = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("binary").alias("text"))
    return materialize(rows.where("id is not null").mapInArrow(_index, INDEX), folder)


def _document_counts(wanted):
    """Index blocks to the number of documents that hold each wanted term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = wanted.value
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for held, counts in zip(batch["terms"], batch["counts"], strict=True):
                held, counts = np.frombuffer(held.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int32)
                at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
                total += np.where(held[at] == terms, counts[at], 0)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], names=["term", "df"])

    return count


class Queries:
    """A bounded set of queries with weights for their terms, and the figures that scores need."""

    def __init__(self, items: list[int], terms: list[np.ndarray], documents: int, tokens: int):
        self.items, self.documents, self.tokens = np.array(items, dtype=np.int64), documents, tokens
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
        self.places = [np.searchsorted(self.terms, t) for t in terms]

    def weigh(self, counts: dict[int, int]) -> None:
        """Set the weight of each term from the number of documents that hold it."""
        n = self.documents
        self.weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(self.terms))], dtype=np.int64)

    def bounds(self, lengths: np.ndarray, rows: int, slices: np.ndarray) -> np.ndarray:
        """For each query and document of a block, a figure that the score does not exceed."""
        factors = 49 + 50 * lengths.astype(float) * self.documents / self.tokens
        worth = np.zeros((len(self.terms), len(lengths)), dtype=np.float32)
        some, claimed, below = np.arange(len(self.terms)), np.uint8(255), 0.0
        for level in range(LEVELS):
            # a term that occurs often is entered under all lower levels too
            claimed = claimed & np.bitwise_and.reduce(slices[signature_rows(self.terms[some], level, rows)], axis=0)
            left = claimed.any(axis=1)
            some, claimed = some[left], claimed[left]
            times = 2.0 ** (level + 1) - 1
            most = 1e9 * times / (1000 * times + 20 * factors) if level < LEVELS - 1 else 1e6
            worth[some] += np.unpackbits(claimed, axis=1, count=len(lengths)) * np.float32(most - below)
            below = most
        weights = self.weights.astype(np.float32)
        # the last factor makes up for what single precision may round off
        return np.array([(weights[p] @ worth[p]).astype(float) * (1 + 2e-7 * (len(p) + LEVELS)) for p in self.places]).reshape(-1, len(lengths))

    def scores(self, terms: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The exact scores of a document for the wanted queries."""
        factor = 50 + 50 * int(counts.sum()) * self.documents // self.tokens
        at = np.minimum(np.searchsorted(terms, self.terms), max(len(terms) - 1, 0))
        found = np.where(terms[at] == self.terms, counts[at], 0) if len(terms) else np.zeros(len(self.terms), np.int64)
        parts = self.weights * (1_000_000_000 * found // (1000 * found + 20 * factor))
        return np.array([parts[self.places[i]].sum() for i in wanted], dtype=np.int64)


def _bounded(queries, keep: int | None, needed=None):
    """Index blocks to (item, doc_id, bound): the `keep` highest bounds, or all that reach `needed`."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = queries.value
        least = needed.value if needed else np.ones(len(held.items))
        best: list[list[np.ndarray]] = []
        row = lambda item, doc_id, top: pa.record_batch([pa.array(item, pa.int64()), pa.array(doc_id, pa.int64()), pa.array(top, pa.float64())], names=["item", "doc_id", "bound"])
        for batch in batches:
            for n, doc_ids, lengths, rows, slices in zip(*(batch[c] for c in ("n_docs", "doc_ids", "lengths", "rows", "slices")), strict=True):
                doc_ids, lengths = np.frombuffer(doc_ids.as_buffer(), np.int64), np.frombuffer(lengths.as_buffer(), np.int64)
                found = held.bounds(lengths, rows.as_py(), np.frombuffer(slices.as_buffer(), np.uint8).reshape(rows.as_py(), -1))
                item, place = np.nonzero(found >= least[:, None])
                if not keep:
                    yield row(item, doc_ids[place], found[item, place])
                    continue
                best.append([item, doc_ids[place], found[item, place]])
                if sum(len(x[0]) for x in best) > 8 * keep * len(held.items):
                    best = [_highest(best, keep)]
        if best:
            yield row(*_highest(best, keep))

    return bound


def _highest(parts: list[list[np.ndarray]], keep: int) -> list[np.ndarray]:
    """The `keep` rows with the highest bounds of each item."""
    item, doc_id, bound = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((-bound, item))
    item, doc_id, bound = item[order], doc_id[order], bound[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return [c[rank < keep] for c in (item, doc_id, bound)]


def _scored(queries):
    """Documents (id, text, items) to their exact scores above zero for these items."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = queries.value
        for batch in batches:
            items, ids, scores = [], [], []
            for doc_id, wanted, (terms, counts) in zip(batch["id"].to_pylist(), batch["items"], term_counts(batch["text"]), strict=True):
                wanted = wanted.values.to_numpy()
                found = held.scores(terms, counts, wanted)
                items.append(held.items[wanted[found > 0]])
                scores.append(found[found > 0])
                ids.append(np.full(len(items[-1]), doc_id))
            columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in (items, ids, scores)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return score


def _exact(texts: DataFrame, candidates: DataFrame, queries) -> DataFrame:
    """Score each document for the items that it is a candidate of."""
    wanted = candidates.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("item").alias("items"))
    return likely_in(texts, "id", candidates.select(F.col("doc_id").alias("id"))).join(wanted, "id").mapInArrow(_scored(queries), "item long, doc_id long, score long")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def search(documents: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text",
           item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The `k` documents that score highest for each item: item_id, rank, doc_id, score.

    Terms are runs of letters, digits and non-ASCII characters with A-Z lower-cased, known by
    64-bit hashes. A term weighs more the fewer documents hold it, and adds more to a document's
    score the more often it occurs there, with less from each occurrence, and less in long documents.
    Only scores above zero count; equal ones rank by doc_id.

    A null or empty document has no terms and is not found, nor is one without an id. Rows that
    share an id are documents of their own with that id. Each item row, repeated or not, has its own
    ranking; items without terms have none. Items are searched in blocks of bounded size. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "lexical_search")
    index = index_documents(documents, f"{folder}/index", id_column, text_column)
    texts = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("binary").alias("text"))
    sizes = index.select("n_docs", "lengths").mapInArrow(_lengths, "n long, tokens long").agg(F.sum("n"), F.sum("tokens")).first()
    asked = items.select(F.col(f"`{item_id_column}`").alias("item_id"), F.col(f"`{item_text_column}`").cast("binary").alias("text")).where("length(text) > 0")
    asked = materialize(asked.withColumn("item", F.monotonically_increasing_id()), f"{folder}/items")
    blocks = max(1, math.ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_BYTES))
    columns = "item long, rank int, doc_id long, score long"
    # with no block to search, the result is this empty part
    asked.limit(0).select("item", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")[1:])).write.parquet(f"{folder}/found/block=-1")
    for block in range(blocks if sizes[0] else 0):
        held = asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").toArrow()
        terms = [t for column in held["text"].chunks for t, _ in term_counts(column)]
        queries = Queries(held["item"].to_pylist(), terms, *sizes)
        counts = index.select("terms", "counts").mapInArrow(_document_counts(spark.sparkContext.broadcast(queries.terms)), "term long, df long")
        queries.weigh({r.term: r.df for r in counts.groupBy("term").agg(F.sum("df").alias("df")).collect()})
        shared = spark.sparkContext.broadcast(queries)
        signatures = index.select("n_docs", "doc_ids", "lengths", "rows", "slices")
        # the documents with the highest bounds show which score a result needs
        probed = _ranked(signatures.mapInArrow(_bounded(shared, PROBED * k), "item long, doc_id long, score double"), PROBED * k)
        reached = _ranked(_exact(texts, materialize(probed, f"{folder}/probed-{block}"), shared), k).where(F.col("rank") == k)
        needed = np.ones(len(queries.items))
        for r in reached.select("item", "score").collect():
            needed[held["item"].index(r.item).as_py()] = r.score
        candidates = signatures.mapInArrow(_bounded(shared, None, spark.sparkContext.broadcast(needed)), "item long, doc_id long, bound double")
        found = _ranked(_exact(texts, materialize(candidates, f"{folder}/candidates-{block}"), shared), k)
        found.select("item", "rank", "doc_id", "score").write.parquet(f"{folder}/found/block={block}")
        shared.destroy()
    found = spark.read.schema(columns).parquet(f"{folder}/found")
    return found.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = sum(int(np.frombuffer(x.as_buffer(), np.int64).sum()) for x in batch["lengths"])
        yield pa.record_batch([pa.array([sum(batch["n_docs"].to_pylist())], pa.int64()), pa.array([tokens], pa.int64())], names=["n", "tokens"])


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
