"""Text probabilities under a hierarchical Pitman-Yor model of words and their spelling.

A word is a customer of the restaurant for the word before it. These restaurants share a parent, the
restaurant of all words, whose tables order words from the spelling model. There, every byte comes
from the restaurant of the bytes before it, and restaurants of longer contexts share the parent of
their shorter one. Gibbs sweeps draw the tables of each dish given those of the last sweep, and the
predictive probabilities of several sweeps are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.quality import held_out
from vitalspark.llm.words import Words
from vitalspark.session import materialize, run_folder
from vitalspark.sources.tables import read_table

BLOCK_BYTES = 8 << 20
# tokens for each share of the pairs of words
SHARE_TOKENS = 4_000_000
# the draw of tables holds for this discount only
DISCOUNT, STRENGTH = 0.5, 1.0
CONTEXT = 4
END = b""
SWEEPS, AVERAGED = 3, 2
# words whose bytes are looked up at once
PART = 50_000


def seat(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of each dish given its customers; `pull` is the weight of a new table.

    With a discount of one half, t + 1 tables are 4 * pull * (n - t) / (t * (2 * n - t - 1)) times as
    likely as t. Numbers more than eight deviations from the likeliest one are left out.
    """
    tables = (customers > 0).astype(np.int64)
    many = np.flatnonzero(customers > 1)
    n, pull = customers[many].astype(np.float64), pull[many]
    b = 2 * n - 1 + 4 * pull
    likeliest = 8 * pull * n / (b + np.sqrt(np.maximum(0, b * b - 16 * pull * n)))
    reach = 8 * np.sqrt(likeliest) + 16
    low, high = np.maximum(1, np.floor(likeliest - reach)), np.minimum(n, np.ceil(likeliest + reach))
    order, done = np.argsort(low - high), 0
    while done < len(order):
        width = int(high[order[done]] - low[order[done]]) + 1
        part = order[done : done + max(1, (1 << 20) // width)]
        t, size, last = low[part, None] + np.arange(width - 1), n[part, None], high[part, None]
        more = np.where(t < last, 4 * pull[part, None] * (size - t) / (t * np.maximum(1, 2 * size - t - 1)), 1)
        chance = np.cumsum(np.where(t < last, np.log(more), -np.inf), axis=1)
        chance = np.column_stack([np.zeros(len(part)), chance])
        chance = np.exp(chance - chance.max(axis=1, keepdims=True)).cumsum(axis=1)
        tables[many[part]] = low[part] + (chance < rng.random((len(part), 1)) * chance[:, -1:]).sum(axis=1)
        done += len(part)
    return tables


class Spelling:
    """Probability of a byte after up to CONTEXT bytes: the last one, and the low five bits of those before.

    A place is a context and a byte in one number, so there are at most 2 ** (16 + 5 * (CONTEXT - 1)).
    """

    def __init__(self, places: np.ndarray, customers: np.ndarray, seed: int, before: Spelling | None = None):
        rng = np.random.default_rng(seed)
        self.places, self.chances, self.contexts, self.passed_on = [], [], [], []
        seated = []
        for level in range(CONTEXT, -1, -1):
            contexts, at = np.unique(places >> 8, return_inverse=True)
            up = self.parent(places, level)
            total = np.bincount(at, customers)
            tables = np.bincount(at)  # at least one for each dish; the last sweep knows better
            parent = before.chance(up, level - 1) if before and level else np.full(len(places), 1 / 256)
            tables = seat(customers, (STRENGTH + DISCOUNT * tables[at]) * parent, rng)
            seated.append((places, customers - DISCOUNT * tables, contexts, at, total, np.bincount(at, tables)))
            places, back = np.unique(up, return_inverse=True)
            customers = np.bincount(back, tables).astype(np.int64)
        for level, (places, kept, contexts, at, total, tables) in enumerate(reversed(seated)):
            passed_on = (STRENGTH + DISCOUNT * tables) / (total + STRENGTH)
            parent = self.chance(self.parent(places, level), level - 1)
            self.places.append(places)
            self.chances.append(kept / (total + STRENGTH)[at] + passed_on[at] * parent)
            self.contexts.append(contexts)
            self.passed_on.append(passed_on)

    @staticmethod
    def parent(places: np.ndarray, level: int) -> np.ndarray:
        """The same byte after a context that is one byte shorter."""
        return (places >> (13 if level > 1 else 16) << 8 | places & 255) if level else places

    def chance(self, places: np.ndarray, level: int | None = None) -> np.ndarray:
        level = len(self.places) - 1 if level is None else level
        if level < 0 or not len(places) or not len(self.places[level]):
            return np.full(len(places), 1 / 256)
        at = np.minimum(np.searchsorted(self.places[level], places), len(self.places[level]) - 1)
        out, new = self.chances[level][at], np.flatnonzero(self.places[level][at] != places)
        if len(new):
            contexts = places[new] >> 8
            at = np.minimum(np.searchsorted(self.contexts[level], contexts), len(self.contexts[level]) - 1)
            passed_on = np.where(self.contexts[level][at] == contexts, self.passed_on[level][at], 1.0)
            out[new] = passed_on * self.chance(self.parent(places[new], level), level - 1)
        return out


def spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of all bytes of the words, each ended by a space, and where each word starts."""
    bounds = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1]
    word = np.repeat(np.arange(len(words)), np.diff(bounds))
    text = np.full(len(word) + len(words), 32, dtype=np.int64)
    text[np.arange(len(word)) + word] = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    starts = bounds[:-1] - bounds[0] + np.arange(len(words))
    position = np.arange(len(text)) - np.repeat(starts, np.diff(bounds) + 1)
    back = lambda k: np.where(position >= k, np.concatenate([np.full(k, 32), text[:-k]])[: len(text)], 32)
    context = back(1)
    for k in range(2, CONTEXT + 1):
        context = context << 5 | back(k) & 31
    return context << 8 | text, starts


class Model(NamedTuple):
    """Spelling, and the customers and tables of the restaurant of all words."""

    spelling: Spelling
    customers: int
    tables: int


def orders(words: pa.Array, model: Model) -> np.ndarray:
    """Logarithm of the weight of a new table for each word in the restaurant of all words."""
    places, starts = spelled(words)
    return np.log(STRENGTH + DISCOUNT * model.tables) + np.add.reduceat(np.log(model.spelling.chance(places)), starts)


def _log(x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(x)


def word_chances(words: pa.Array, customers: np.ndarray, tables: np.ndarray, model: Model, order: np.ndarray | None = None) -> np.ndarray:
    """Logarithm of each word's probability in the restaurant of all words, in which it has these customers and tables.

    `order` is what `orders` gives, if it is known. Long words can be less likely than the smallest double.
    """
    return np.logaddexp(_log(customers - DISCOUNT * tables), orders(words, model) if order is None else order) - np.log(model.customers + STRENGTH)


def fit_model(seated: DataFrame, last: Model | None, sweep: int) -> Model:
    """The model that the tables of all words give.

    The words' tables are summed by place, whose number the contexts of bytes bound.
    """

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _each(batches):
            words, tables = _words(*row[:2]), _unpacked(row[4])
            for i in range(0, len(words), PART):
                place, starts = spelled(words[i : i + PART])
                n = np.repeat(tables[i : i + PART], np.diff(starts, append=len(place)))
                found, at = np.unique(place[n > 0], return_inverse=True)
                yield pa.record_batch([pa.array(found), pa.array(np.bincount(at, n[n > 0]).astype(np.int64))], names=["place", "n"])

    by_place = seated.select("data").mapInArrow(ordered, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).sort("place").toArrow()
    customers, tables = seated.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("customers", "tables"))).first()
    return Model(Spelling(by_place["place"].to_numpy(), by_place["n"].to_numpy(), sweep, last.spelling if last else None), customers, tables)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers with their type and how many they are; integers, none below zero, in the fewest bytes.

    All first bytes stand before all second ones, since high bytes are mostly zero.
    """
    if numbers.dtype.kind != "f":
        numbers = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return numbers.dtype.str.encode() + len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    kind, n = np.dtype(data[:3].decode()), int.from_bytes(data[3:11], "little")
    planes = np.frombuffer(pa.decompress(data[11:], kind.itemsize * n, "zstd"), dtype=np.uint8)
    return planes.reshape(kind.itemsize, n).T.copy().view(kind).ravel().astype(np.float64 if kind.kind == "f" else np.int64)


def _text(words: pa.Array) -> list[bytes]:
    """Words as two packed values: their lengths, and their bytes end to end."""
    bounds = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1]
    return [_packed(np.diff(bounds)), pa.compress((words.buffers()[2] or pa.py_buffer(b"")).slice(int(bounds[0]), int(bounds[-1] - bounds[0])), "zstd", asbytes=True)]


def _words(lengths: bytes, text: bytes) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(_unpacked(lengths))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.decompress(text, int(bounds[-1]), "zstd")])


# Packed values about a share of the words or pairs, for one block or for all (null)
ROWS = "share int, block long, data array<binary>"


def _rows(rows: list[tuple[int, int | None, list[bytes]]]) -> pa.Table:
    share, block, data = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table([pa.array(share, pa.int32()), pa.array(block, pa.int64()), pa.array(data, pa.list_(pa.binary()))], names=["share", "block", "data"])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    return (batch["data"][i].as_py() for batch in batches for i in range(batch.num_rows))


def _by_share(rows: pa.Table) -> list[tuple[int, list[bytes]]]:
    return sorted(zip(rows["share"].to_pylist(), rows["data"].to_pylist(), strict=True), key=lambda r: r[0])


def _numbered(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The texts' words as numbers, each text ended by END, number 0; how many each text has; the different words."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(b"").view(pa.string())))
    found = pa.concat_arrays([pa.array([""]), words.flatten()]).dictionary_encode()
    number, text = found.indices.to_numpy()[1:], np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    # white space at the ends of a text leaves empty words
    number, text = number[number > 0], text[number > 0]
    tokens = np.zeros(len(number) + len(texts), dtype=np.int32)
    tokens[np.arange(len(number)) + text] = number
    return tokens, np.bincount(text, minlength=len(texts)) + 1, found.dictionary.view(pa.binary())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole rows that have about BLOCK_BYTES together."""
    rows, size = [], 0
    for batch in batches:
        while batch.num_rows:
            ends = size + np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 100)
            n = min(int(np.searchsorted(ends, BLOCK_BYTES)) + 1, len(ends))
            rows.append(batch.slice(0, n))
            size, batch = int(ends[n - 1]), batch.slice(n)
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(rows)
                rows, size = [], 0
    if rows:
        yield pa.Table.from_batches(rows)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, held_out, text) to blocks of texts: all tokens as numbers of words, and the different words with counts in training."""
    block = TaskContext.get().partitionId() << 32
    for rows in _cut(batches):
        tokens, sizes, words = _numbered(rows["text"].combine_chunks())
        held = rows["held_out"].fill_null(False).to_numpy()
        n = np.bincount(tokens[np.repeat(~held, sizes)], minlength=len(words))
        columns = {"block": [block], "ids": [rows["id"].to_pylist()], "held_out": [rows["held_out"].to_pylist()], "sizes": [sizes], "tokens": [_packed(tokens)], "words": [[*_text(words), _packed(n)]]}
        yield pa.record_batch([pa.array(columns[f.name], f.type) for f in BLOCK], schema=BLOCK)
        block += 1


BLOCK = pa.schema({"block": pa.int64(), "ids": pa.list_(pa.int64()), "held_out": pa.list_(pa.bool_()), "sizes": pa.list_(pa.int64()),
                   "tokens": pa.binary(), "words": pa.list_(pa.binary())})


def _spread(shares: int):
    """The words of each block with their places and counts in training, one row for each share of the words."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (lengths, text, n) in ((batch["block"][i].as_py(), batch["words"][i].as_py()) for batch in batches for i in range(batch.num_rows)):
            words, n = _words(lengths, text), _unpacked(n)
            # END, the first word, has no bytes to hash
            hashes, _ = Words().hashes(np.frombuffer(words.buffers()[2], dtype=np.uint8), np.frombuffer(words.buffers()[1], dtype=np.int32)[1:])
            share = np.concatenate([[0], hashes % np.uint64(shares)]).astype(np.int64)
            order = np.argsort(share, kind="stable")
            words, cuts = words.take(pa.array(order)), np.searchsorted(share[order], np.arange(shares + 1))
            yield from _rows([(i, block, [_packed(np.diff(order[a:b], prepend=0)), *_text(words[a:b]), _packed(n[order[a:b]])])
                              for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)) if b > a]).to_batches()

    return spread


def _named(shares: int):
    """Numbers the words of a share, frequent ones first: places, numbers and counts for each block, and all words with their counts."""

    def name(spread: pa.Table) -> pa.Table:
        rows, share = spread["data"].to_pylist(), spread["share"][0].as_py()
        words = pa.concat_arrays([_words(lengths, text) for _, lengths, text, _ in rows]).dictionary_encode()
        at, n = words.indices.to_numpy(), [_unpacked(n) for *_, n in rows]
        count = np.bincount(at, np.concatenate(n)).astype(np.int64)
        order = np.argsort(-count, kind="stable")
        key = np.empty(len(order), dtype=np.int64)
        key[order] = np.arange(len(order))
        parts = np.split(at, np.cumsum([len(x) for x in n])[:-1])
        out = [(share, block, [place, _packed(key[part]), _packed(count[part])]) for block, (place, *_), part in zip(spread["block"].to_pylist(), rows, parts, strict=True)]
        named = _rows([*out, (share, None, [*_text(words.dictionary.take(pa.array(order))), _packed(count[order])])])
        known = lambda x: pa.array([None] * len(out) + [int(x)], pa.int64())
        return named.append_column("tokens", known(count.sum())).append_column("types", known((count > 0).sum()))

    return name


def _placed(rows: list[tuple[int, list[bytes]]], field: int, places: list[np.ndarray], shares: int = 0) -> np.ndarray:
    """One value for each word of a block, in the block's order, from the rows of all shares; with `shares`, numbers among all words."""
    values = [_unpacked(data[field]) * (shares or 1) + (share if shares else 0) for share, data in rows]
    out = np.empty(sum(map(len, values)), dtype=values[0].dtype)
    out[np.concatenate(places)] = np.concatenate(values)
    return out


def _places(rows: list[tuple[int, list[bytes]]]) -> list[np.ndarray]:
    return [np.cumsum(_unpacked(data[0])) for _, data in rows]


def _pairs(tokens: np.ndarray, numbers: np.ndarray, shares: int) -> tuple[np.ndarray, int]:
    """The pair of each token and the one before it, as one number: its share, and both words' ranks in so many bits each.

    A share has all occurrences of its pairs. Every text ends with END, so that is what stands
    before a text, the first one included.
    """
    rank, bits = np.empty(len(numbers), dtype=np.int64), len(numbers).bit_length()
    rank[np.argsort(numbers)] = np.arange(len(numbers))
    mixed = (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[np.roll(tokens, 1)] + numbers.astype(np.uint64)[tokens]
    share = (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.int64) % shares
    return (share << bits | rank[np.roll(tokens, 1)]) << bits | rank[tokens], bits


def _dealt(shares: int):
    """The different pairs of each block with counts in training, in ascending order, one row for each share."""

    def deal(block: pa.Table, named: pa.Table) -> pa.Table:
        rows = _by_share(named)
        numbers = _placed(rows, 1, _places(rows), shares)
        pairs, bits = _pairs(_unpacked(block["tokens"][0].as_py()), numbers, shares)
        held = np.repeat(pc.list_flatten(block["held_out"]).fill_null(False).to_numpy(), pc.list_flatten(block["sizes"]).to_numpy())
        pairs = np.sort(pairs << 1 | held)
        first = np.flatnonzero(np.diff(pairs >> 1, prepend=-1))
        n, pairs, numbers = np.add.reduceat(1 - (pairs & 1), first), pairs[first] >> 1, np.sort(numbers)
        before, word = numbers[pairs >> bits & (1 << bits) - 1], numbers[pairs & (1 << bits) - 1]
        cuts = np.searchsorted(pairs >> 2 * bits, np.arange(shares + 1))
        return _rows([(i, block["block"][0].as_py(), [_packed(np.diff(before[a:b], prepend=0)), _packed(word[a:b]), _packed(n[a:b])])
                      for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a])

    return deal


def _counted(shares: int):
    """The different pairs of a share: where those of each block are among them, and what sweeps need.

    That is the pairs' counts; words before and after in pairs that occur more than once, as places in
    a list of words; that list, by share of the words; and how often its words are second and first in other pairs.
    """

    def count(dealt: pa.Table) -> pa.Table:
        rows, share = dealt["data"].to_pylist(), dealt["share"][0].as_py()
        before, word = np.concatenate([np.cumsum(_unpacked(r[0])) for r in rows]), np.concatenate([_unpacked(r[1]) for r in rows])
        n = [_unpacked(r[2]) for r in rows]
        names = None
        if max(before.max(), word.max()) >> 31:  # too large for two of them in 64 bits
            names, at = np.unique(np.concatenate([before, word]), return_inverse=True)
            before, word = np.split(at, 2)
        pairs, at = np.unique(before << 32 | word, return_inverse=True)
        parts = np.split(at, np.cumsum([len(x) for x in n])[:-1])
        out = [(share, block, [_packed(np.diff(part, prepend=0))]) for block, part in zip(dealt["block"].to_pylist(), parts, strict=True)]
        n = np.bincount(at, np.concatenate(n)).astype(np.int64)
        before, word, learned = pairs[n > 0] >> 32, pairs[n > 0] & 0xFFFFFFFF, n[n > 0]
        words = np.unique(np.concatenate([before, word]))
        before, word = np.searchsorted(words, before), np.searchsorted(words, word)
        words = words if names is None else names[words]
        order = np.argsort(words % shares, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        before, word, once = place[before], place[word], learned == 1
        values = n, before[~once], word[~once], words[order], np.bincount(word[once], minlength=len(words)), np.bincount(before[once], minlength=len(words))
        return _rows([*out, (share, None, [_packed(v) for v in values])])

    return count


def _drawn(shares: int, sweep: int):
    """Draws the tables of a share's pairs, given the parent's chances of the last sweep, and sums them by word for each share of the words.

    A pair that occurs once has one table, and in the first sweep all have. `seated` sums the tables of the sweeps that are averaged.
    """

    def draw(pairs: pa.Table, last: pa.Table | None) -> pa.Table:
        share = pairs["share"][0].as_py()
        n, before, word, words, once_after, once_before = map(_unpacked, pairs["data"][0].as_py())
        tables, seated = np.ones(len(word), dtype=np.int64), np.zeros(len(word), dtype=np.int64)
        if last is not None:
            seated = _unpacked(last.filter(pc.is_null(last["block"]))["data"][0].as_py()[0])
            answers = _by_share(last.filter(pc.is_valid(last["block"])))
            chance, opened = (np.concatenate([np.zeros(0), *(_unpacked(data[i]) for _, data in answers)]) for i in (0, 1))
            pull = (opened * DISCOUNT + STRENGTH)[before] * np.exp(chance)[word]
            tables = seat(n[n > 1], pull, np.random.default_rng([SWEEPS, sweep, share]))
        if sweep >= SWEEPS - AVERAGED:
            seated = seated + tables
        after, ahead = (once + np.bincount(at, tables, len(words)).astype(np.int64) for once, at in ((once_after, word), (once_before, before)))
        cuts = np.searchsorted(words % shares, np.arange(shares + 1))
        return _rows([(share, None, [_packed(seated)]), *((i, share, [_packed(np.diff(words[a:b] // shares, prepend=0)), _packed(after[a:b]), _packed(ahead[a:b])])
                                                         for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a)])

    return draw


def _seated(sweep: int):
    """Customers of a share's words in the restaurant of all words, tables that their own restaurants have, and tables drawn under the last model."""

    def seats(words: pa.Table, sums: pa.Table) -> pa.Table:
        share, (lengths, text, *order) = words["share"][0].as_py(), words["data"][0].as_py()
        size = len(_unpacked(lengths))
        customers, opened = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for key, after, ahead in sums["data"].to_pylist():
            key = np.cumsum(_unpacked(key))
            customers[key] += _unpacked(after)
            opened[key] += _unpacked(ahead)
        tables = seat(customers, np.exp(_unpacked(order[0])), np.random.default_rng([sweep, share])) if sweep else np.minimum(customers, 1)
        seated = _rows([(share, None, [lengths, text, *map(_packed, (customers, opened, tables))])])
        return seated.append_column("customers", pa.array([int(customers.sum())])).append_column("tables", pa.array([int(tables.sum())]))

    return seats


def _chances(known: Broadcast[Model], sweep: int):
    """Adds to a share's words what orders tables of them, their chances in the restaurant of all words, and the tables that their own have."""

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, data in ((batch["share"][i].as_py(), batch["data"][i].as_py()) for batch in batches for i in range(batch.num_rows)):
            words, (customers, opened, tables) = _words(*data[:2]), map(_unpacked, data[2:])
            order = np.concatenate([orders(words[i : i + PART], known.value) for i in range(0, len(words), PART)])
            chance = word_chances(words, customers, tables, known.value, order)
            found = _rows([(share, None, [*data[:2], _packed(order.astype(np.float32)), _packed(chance.astype(np.float32)), _packed(opened)])])
            yield from found.append_column("sweep", pa.array([sweep], pa.int32())).to_batches()

    return chances


def _answered(field: int):
    """The chances and tables of the words that are asked for, of one sweep after the other; `field` has their numbers in the share."""

    def answer(asked: pa.Table, found: pa.Table) -> pa.Table:
        values = [_unpacked(data[i]) for data in found.sort_by("sweep")["data"].to_pylist() for i in (3, 4)]
        values = [v.astype(np.float32) if v.dtype.kind == "f" else v for v in values]
        out = []
        for share, block, data in zip(*(asked[c].to_pylist() for c in ("share", "block", "data")), strict=True):
            at = _unpacked(data[field])
            at = at if field else np.cumsum(at)
            out.append((share, block, [_packed(v[at]) for v in values]))
        return _rows(out)

    return answer


def _kept(pairs: pa.Table, last: pa.Table) -> pa.Table:
    """For each block, the customers that its pairs keep after discounts, in units of DISCOUNT / AVERAGED."""
    n = _unpacked(pairs.filter(pc.is_null(pairs["block"]))["data"][0].as_py()[0])
    kept = n * round(AVERAGED / DISCOUNT) - AVERAGED * (n == 1)
    kept[n > 1] -= _unpacked(last["data"][0].as_py()[0])
    blocks = pairs.filter(pc.is_valid(pairs["block"]))
    return _rows([(share, block, [_packed(kept[np.cumsum(_unpacked(data[0]))])]) for share, block, data in zip(*(blocks[c].to_pylist() for c in ("share", "block", "data")), strict=True)])


def _written(df: DataFrame, path: str) -> DataFrame:
    """`df` from a table of its own; the shuffle files of its making go at once, not when the driver collects garbage."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return materialize(df, path)
    finally:
        conf.set(name, before)


def _spent(spark: SparkSession, *paths: str) -> None:
    """Removes tables that this run has written and no longer reads."""
    for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, paths):
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def score_texts(documents: DataFrame, held: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score all texts under a model of those that are not `held` out.

    Gives doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score, both scores as
    log10 of the text's probability. Tokens are words between ASCII white space, with A-Z
    lower-cased, and one end of text; a null text has only its end. `n_known` tokens occur in
    training. `base_score` takes each token at its training count plus one. Rows may repeat.

    Texts are cut into blocks of BLOCK_BYTES. The different words of each block are dealt out to shares,
    packed, to be counted and numbered, frequent ones first. So are its pairs of words, by these numbers.
    In each sweep shares of pairs and of words send each other what they need, packed as well, and so do
    blocks get what they need for their scores. No task or executor holds all words.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "language_model")
    texts = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), held.alias("held_out"), F.col(f"`{text_column}`").cast("binary").alias("text"))
    blocks = _written(texts.mapInArrow(_blocks, "block long, ids array<long>, held_out array<boolean>, sizes array<long>, tokens binary, words array<binary>"), f"{folder}/blocks")
    shares = 1 + (blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0) // SHARE_TOKENS
    named = _written(blocks.select("block", "words").mapInArrow(_spread(shares), ROWS).groupBy("share").applyInArrow(_named(shares), f"{ROWS}, tokens long, types long"), f"{folder}/named")
    tokens, types = named.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "types"))).first()
    of_blocks, words = named.where("block is not null").select("share", "block", "data"), named.where("block is null").select("share", "data")

    dealt = blocks.select("block", "held_out", "sizes", "tokens").groupBy("block").cogroup(of_blocks.groupBy("block")).applyInArrow(_dealt(shares), ROWS)
    pairs = _written(dealt.groupBy("share").applyInArrow(_counted(shares), ROWS), f"{folder}/pairs")
    counted = pairs.where("block is null")

    model, found, averaged = None, words, []
    drawn = _written(counted.groupBy("share").applyInArrow(lambda pairs: _drawn(shares, 0)(pairs, None), ROWS), f"{folder}/drawn0")
    for sweep in range(SWEEPS):
        seated = found.groupBy("share").cogroup(drawn.where("block is not null").groupBy("share")).applyInArrow(_seated(sweep), f"{ROWS}, customers long, tables long")
        seated = _written(seated, f"{folder}/seated{sweep}")
        model = fit_model(seated, model, sweep)
        found = _written(seated.mapInArrow(_chances(spark.sparkContext.broadcast(model), sweep), f"{ROWS}, sweep int"), f"{folder}/found{sweep}")
        _spent(spark, f"{folder}/seated{sweep}")
        if sweep >= SWEEPS - AVERAGED:
            averaged.append(found)
        if sweep < SWEEPS - 1:
            answers = drawn.where("block is not null").groupBy("share").cogroup(found.groupBy("share")).applyInArrow(_answered(0), ROWS)
            last = answers.withColumn("pairs", F.col("block").cast("int")).union(drawn.where("block is null").withColumn("pairs", F.col("share")))
            found = found.select("share", F.expr("slice(data, 1, 3)").alias("data"))
            drawn = _written(counted.groupBy("share").cogroup(last.groupBy("pairs")).applyInArrow(_drawn(shares, sweep + 1), ROWS), f"{folder}/drawn{sweep + 1}")
            _spent(spark, f"{folder}/drawn{sweep}")

    kept = pairs.groupBy("share").cogroup(drawn.where("block is null").groupBy("share")).applyInArrow(_kept, ROWS)
    answers = of_blocks.groupBy("share").cogroup(reduce(DataFrame.union, averaged).groupBy("share")).applyInArrow(_answered(1), ROWS)
    answers = _written(kept.withColumn("kind", F.lit("kept")).union(answers.withColumn("kind", F.lit("words"))), f"{folder}/answers")
    _spent(spark, f"{folder}/pairs", f"{folder}/drawn{SWEEPS - 1}", *(f"{folder}/found{sweep}" for sweep in range(SWEEPS)))

    def total(block: pa.Table, answers: pa.Table) -> pa.Table:
        named, kept, of_words = (_by_share(answers.filter(pc.equal(answers["kind"], kind))) for kind in ("named", "kept", "words"))
        places = _places(named)
        value, count = [_placed(of_words, i, places) for i in range(2 * AVERAGED)], _placed(named, 2, places)
        column = {name: pc.list_flatten(block[name]) for name in ("ids", "held_out", "sizes")}
        sizes = column["sizes"].to_numpy()
        pairs, bits = _pairs(_unpacked(block["tokens"][0].as_py()), _placed(named, 1, places, shares), shares)
        pairs, at = np.unique(pairs, return_inverse=True)
        by_rank = np.argsort(_placed(named, 1, places, shares))
        before, word = by_rank[pairs >> bits & (1 << bits) - 1], by_rank[pairs & (1 << bits) - 1]
        chance = _log(np.concatenate([_unpacked(data[0]) for _, data in kept]) * (DISCOUNT / AVERAGED))
        for of_word, opened in zip(value[::2], value[1::2], strict=True):
            chance = np.logaddexp(chance, np.log((STRENGTH + DISCOUNT * opened) / AVERAGED)[before] + of_word[word])
        # each token has a follower, so a word has as many customers after it as it has tokens
        chance -= np.log(count + STRENGTH)[before]
        text = np.repeat(np.arange(len(sizes)), sizes)
        each = (count > 0)[word], np.log10((count + 1) / (tokens + types + 1))[word], chance / np.log(10)
        n_known, base, score = (np.bincount(text, x[at], minlength=len(sizes)) for x in each)
        return pa.table([column["ids"], column["held_out"], column["sizes"], pa.array(n_known.astype(np.int64)), pa.array(np.full(len(sizes), tokens)), pa.array(base), pa.array(score)],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = answers.union(of_blocks.withColumn("kind", F.lit("named")))
    return (blocks.select("block", "ids", "held_out", "sizes", "tokens").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(total, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def perplexity(scores: DataFrame) -> DataFrame:
    """Perplexity for each token of held-out and of training texts: held_out, n_tokens, perplexity, base_perplexity."""
    each = lambda column: F.pow(F.lit(10.0), -F.sum(column) / F.sum("n_tokens"))
    return scores.groupBy("held_out").agg(F.sum("n_tokens").alias("n_tokens"), each("score").alias("perplexity"), each("base_score").alias("base_perplexity"))


def scored_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    return score_texts(read_table(spark, tables_dir, "documents"), held_out("doc_id", 7, 2))
