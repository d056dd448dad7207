"""Benchmark passages in training documents, found with a suffix automaton of the benchmark items."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.words import NOT_ALPHANUMERIC, Words, pieces
from vitalspark.sources.tables import read_table

WORDS_AT_ONCE = 200_000


class ItemAutomaton:
    """Suffix automaton of all items (id, word hashes), each added as a string of its own.

    A window is `window` consecutive words of an item, or all of a shorter one.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.short: dict[int, set[tuple[int, str]]] = {}
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item, words in items:
            state = 0
            for word in words:
                state = up = self.next[state][word]
                while up > 0 and item not in self.items[up]:
                    self.items[up].add(item)
                    up = self.link[up]
            if 0 < len(words) < window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.short.setdefault(state, set()).add((len(words), item))
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], dtype=np.uint64))
        self.shortest = min((min(len(words), window) for _, words in items if words), default=0)

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after `word` for the strings of `state`, cut out of a longer one if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def search(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside occurrences of windows, and the items these windows belong to."""
        state = length = 0
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            longest, up = 0, state
            if length >= self.window:
                longest = self.window
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                found |= self.items[up]
            while self.short and up > 0:
                for n, item in self.short.get(up, ()):
                    if n <= length:
                        longest = max(longest, n)
                        found.add(item)
                up = self.link[up]
            if longest:
                if spans and spans[-1][1] >= end - longest:
                    spans[-1] = (min(spans[-1][0], end - longest), end)
                    while len(spans) > 1 and spans[-2][1] >= spans[-1][0]:
                        first, _ = spans.pop(-2)
                        spans[-1] = (min(first, spans[-1][0]), end)
                else:
                    spans.append((end - longest, end))
        return spans, found


def _hits(automaton):
    """(id, text) to (id, digest of the text, number of words, spans of hit words, items found)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = automaton.value, Words(NOT_ALPHANUMERIC)
        for batch in batches:
            counts, spans, items = [], [], []
            for _, data, bounds in pieces(batch["text"]):
                words, starts = tokens.hashes(data, bounds)
                counts.append(np.diff(starts))
                spans += [[] for _ in counts[-1]]
                items += [[] for _ in counts[-1]]
                if not len(held.vocabulary) or not len(words):
                    continue
                # only runs of item words as long as the shortest window can hold one
                at = np.minimum(np.searchsorted(held.vocabulary, words), len(held.vocabulary) - 1)
                known = np.flatnonzero(held.vocabulary[at] == words)
                text = np.searchsorted(starts, known, side="right") - 1
                cuts = np.flatnonzero((np.diff(known) > 1) | (np.diff(text) > 0)) + 1
                first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(known)]])
                for a, b in zip(first, last, strict=True):
                    if b - a >= held.shortest:
                        found, named = held.search(words[known[a] : known[b - 1] + 1].tolist())
                        if found:
                            row, offset = text[a] - len(counts[-1]), known[a] - starts[text[a]]
                            spans[row] += [(int(offset + x), int(offset + y)) for x, y in found]
                            items[row] = sorted({*items[row], *named})
            kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch(
                [batch["id"], batch["digest"], pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                 pa.array([[{"first": a, "end": b} for a, b in x] for x in spans], kind), pa.array(items, pa.list_(pa.string()))],
                names=["id", "digest", "n_words", "spans", "items"])

    return search


def _covered(spans: Column) -> Column:
    """Words inside any of the sorted spans, which may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        F.greatest(s.end, x.end).alias("end"), (s.n + F.greatest(F.lit(0), x.end - F.greatest(s.end, x.first))).alias("n")), lambda s: s.n)


def find_overlap(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_id_column: str = "item_id", item_text_column: str = "text", *, window: int = 13, percent: int = 5) -> DataFrame:
    """Find words of documents that occur in benchmark items: doc_id, n_words, n_hit, spans, items, contaminated.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A word is hit
    if it lies in an occurrence of `window` consecutive words of an item, or of a whole shorter
    item. `spans` holds the hit runs of words (first, end), `items` the ids, as sorted strings, of
    the items found, and `contaminated` is true if at least `percent` per cent of the words are hit.

    Items are searched in blocks of about WORDS_AT_ONCE words, so what is sent to the executors is
    bounded, and documents are read once for each block. A null or empty document has no words, and
    an item without id or words no windows. Rows with an item's id repeated add to that item. Every
    document row gives a row, also where ids repeat or are null. Other columns are ignored.
    """
    spark = documents.sparkSession
    wanted = items.select(F.col(f"`{item_id_column}`").cast("string").alias("id"), F.col(f"`{item_text_column}`").cast("binary").alias("text")).dropna()
    blocks = max(1, math.ceil((wanted.agg(F.sum(F.length("text"))).first()[0] or 0) / (6 * WORDS_AT_ONCE)))
    texts = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("binary").alias("text"), F.xxhash64("text").alias("digest"))
    found = None
    for block in range(blocks):
        held = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        hashes = [h[b[0] : b[-1]].tolist() for column in held["text"].chunks for _, d, o in pieces(column, 1) for h, b in [Words(NOT_ALPHANUMERIC).hashes(d, o)]]
        automaton = spark.sparkContext.broadcast(ItemAutomaton(list(zip(held["id"].to_pylist(), hashes, strict=True)), window))
        part = texts.mapInArrow(_hits(automaton), "id long, digest long, n_words long, spans array<struct<first: int, end: int>>, items array<string>")
        found = part if found is None else found.union(part)
    if blocks > 1:
        # equal rows give equal parts; they are counted, merged, and repeated again
        found = (found.groupBy("id", "digest", "n_words").agg(
            F.flatten(F.collect_set("spans")).alias("spans"), F.flatten(F.collect_set("items")).alias("items"), (F.count("*") / blocks).cast("int").alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))))
    hit = found.select(F.col("id").alias("doc_id"), "n_words", F.array_sort("spans").alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))
    hit = hit.withColumn("n_hit", _covered(F.col("spans")))
    return hit.select("doc_id", "n_words", "n_hit", "spans", "items",
                      ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of all documents with the benchmark items."""
    found = find_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
