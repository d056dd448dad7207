"""The cheapest repair of conversations, found by searching an edit lattice from both ends.

A sound conversation is empty, or an optional system turn followed by user and assistant turns that
alternate, from the user's first to the assistant's last. A node of the lattice is a number of turns
read and the role written last. Its edges are the edits, each with a cost and an initial:

    K keep a turn 0, R give it the role that comes next 1, D delete it 2, I insert an empty turn 5

Blank and repeated turns must go. A turn that was cut off costs 5 more if it stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.session import materialize, run_folder

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The role written last: nothing yet, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
CLOSED = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# A turn as one character: its role's initial, as it is, cut off, or to be deleted; x is any other role.
SOUND, CUT, DEAD = "suax", "SUAX", "0123"

# Turns that one search covers. Longer conversations are put together from the results of several.
SEGMENT = 512


def _edits(code: str) -> Iterator[tuple[int, int, int, str]]:
    """The edits that read a turn: role before, role after, cost, initial."""
    for before in range(4):
        yield before, before, DELETE, "D"
        if code not in DEAD:
            more = CUT_OFF if code in CUT else 0
            yield before, NEXT[before], REROLE + more, "R"
            if (code.lower(), before) in FOLLOWS:
                yield before, FOLLOWS[code.lower(), before], KEEP + more, "K"


FORWARD = {c: [[(b, n, i) for a, b, n, i in _edits(c) if a == q] for q in range(4)] for c in SOUND + CUT + DEAD}
BACKWARD = {c: [[(a, n, i) for a, b, n, i in _edits(c) if b == q] for q in range(4)] for c in SOUND + CUT + DEAD}
INSERTED_BEFORE = [[a for a in range(4) if NEXT[a] == q] for q in range(4)]


@lru_cache(maxsize=50_000)
def cheapest(codes: str, start: int, ends: tuple[int, ...], closing: bool) -> tuple[float, str]:
    """Cost and initials of the cheapest edits from role `start` to one of `ends`, the least initials of equal ones.

    Dijkstra's search runs from both ends. Its heaps go by cost and then by turns read, so a node is
    settled with the least initials of its cheapest ways. The searches go on until no way of equal
    cost can still cross from one to the other. Only with `closing` may turns be inserted at the end.
    The cost is infinite if no edits lead there.
    """
    size = len(codes)
    heaps = [[(0, 0, "", start)], [(0, 0, "", q) for q in ends]]
    settled: tuple[dict, dict] = ({}, {})
    reached = [0, 0]
    best: tuple[float, str] = (float("inf"), "")
    while heaps[0] or heaps[1]:
        tops = [h[0][0] if h else r for h, r in zip(heaps, reached, strict=True)]
        if sum(tops) > best[0]:
            break
        side = 0 if heaps[0] and (not heaps[1] or (tops[0], len(settled[0])) <= (tops[1], len(settled[1]))) else 1
        cost, read, audit, role = heappop(heaps[side])
        place = size - read if side else read
        if (place, role) in settled[side]:
            continue
        settled[side][place, role] = cost, audit
        reached[side] = cost
        if (place, role) in settled[1 - side]:
            other, rest = settled[1 - side][place, role]
            best = min(best, (cost + other, rest + audit if side else audit + rest))
        if side:
            steps = [(place - 1, r, n, i) for r, n, i in BACKWARD[codes[place - 1]][role]] if place else []
            if place < size or closing:
                steps += [(place, r, INSERT, "I") for r in INSERTED_BEFORE[role]]
        else:
            steps = [(place + 1, r, n, i) for r, n, i in FORWARD[codes[place]][role]] if place < size else []
            if place < size or closing:
                steps.append((place, NEXT[role], INSERT, "I"))
        for place, role, more, initial in steps:
            longer = initial + audit if side else audit + initial
            if (place, role) in settled[1 - side]:
                other, rest = settled[1 - side][place, role]
                best = min(best, (cost + more + other, rest + longer if side else longer + rest))
            if (place, role) not in settled[side]:
                heappush(heaps[side], (cost + more, size - place if side else place, longer, role))
    return best


def _options(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments to their cheapest edits between all roles that can stand before and after them.

    `place` ranks the initials of a segment's options, so that they can be compared without them.
    """
    names = ["conversation", "segment", "start", "end", "cost", "place", "audit"]
    for batch in batches:
        rows = []
        for conversation, segment, codes, first, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = [(start, end[0], *cheapest(codes, start, end, last)) for start in ((NOTHING,) if first else range(4))
                     for end in ([CLOSED] if last else [(q,) for q in range(4)])]
            found = [x for x in found if x[2] < float("inf")]
            ranks = {audit: i for i, audit in enumerate(sorted({x[3] for x in found}))}
            rows += [(conversation, segment, start, end, cost, ranks[audit], audit) for start, end, cost, audit in found]
        kinds = [batch["conversation"].type, pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.string()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 7, kinds, strict=True)], names=names)


def choose(segments: list[list[tuple[int, int, int, int]]]) -> list[tuple[int, int]]:
    """The start and end of each segment in the cheapest repair of all, the least initials of equal ones.

    Each segment lists its options (start, end, cost, place). From the last one on, it keeps for each
    start the cost, and the order among starts, of the edits from there to the conversation's end.
    """
    after, chosen = {q: (0, 0) for q in range(4)}, []
    for options in reversed(segments):
        best: dict[int, tuple] = {}
        for start, end, cost, place in options:
            if end in after:
                way = (cost + after[end][0], place, after[end][1], end)
                best[start] = min(best.get(start, way), way)
        order = {x: i for i, x in enumerate(sorted({w[1:3] for w in best.values()}))}
        after = {start: (w[0], order[w[1:3]]) for start, w in best.items()}
        chosen.append({start: w[3] for start, w in best.items()})
    role, out = NOTHING, []
    for ends in reversed(chosen):
        out.append((role, ends[role]))
        role = ends[role]
    return out


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations with the options of all their segments to the one taken in each segment."""
    for batch in batches:
        rows = []
        for conversation, options in zip(batch["conversation"].to_pylist(), batch["options"].to_pylist(), strict=True):
            segments: dict[int, list] = {}
            for o in options:
                segments.setdefault(o["segment"], []).append((o["start"], o["end"], o["cost"], o["place"]))
            numbers = sorted(segments)
            rows += [(conversation, n, a, b) for n, (a, b) in zip(numbers, choose([segments[n] for n in numbers]), strict=True)]
        kinds = [batch["conversation"].type, pa.int64(), pa.int32(), pa.int32()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["conversation", "segment", "start", "end"])


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of segments to the turns that they leave: place, turn kept (null: inserted), new role (null: its own)."""
    for batch in batches:
        rows = []
        columns = (batch[c].to_pylist() for c in ("conversation", "segment", "start", "audit", "codes", "turns"))
        for conversation, segment, role, audit, codes, turns in zip(*columns, strict=True):
            read = 0
            for place, edit in enumerate(audit):
                if edit != "D":
                    role = FOLLOWS[codes[read].lower(), role] if edit == "K" else NEXT[role]
                    rows.append((conversation, segment, place, None if edit == "I" else turns[read], None if edit == "K" else ROLES[role]))
                read += edit != "I"
        kinds = [batch["conversation"].type, pa.int64(), pa.int32(), pa.int64(), pa.string()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds, strict=True)],
                              names=["conversation", "segment", "place", "at", "new_role"])


class Repair:
    """Faults of conversations, their cheapest repair, and the repaired turns.

    `turns` has a conversation's id, a turn number, a role and a text, in columns that may be named.
    Turns go by number, those without one first, and equal numbers by role and text. A null text is
    blank. Rows without a conversation's id are left out. Other columns are ignored.

    A turn is blank without a visible character, repeated if an earlier turn has its role and text,
    and cut off if its last visible character is none of . ! ?; the first of these that holds is its
    fault. No step needs all turns of a conversation in one task.
    """

    def __init__(self, turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"):
        self.folder = run_folder(turns.sparkSession, "conversations")
        self.id_column = conversation
        rows = turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                            F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text")).where("conversation is not null")
        order = ["conversation", "turn", "role", "digest"]
        rows = rows.withColumn("digest", F.md5(F.coalesce("text", F.lit("")))).repartitionByRange(*order).sortWithinPartitions(*order)
        rows = materialize(rows.withColumn("at", F.monotonically_increasing_id()), f"{self.folder}/turns")
        same = ["conversation", F.coalesce(F.concat(F.lit("="), "role"), F.lit("")).alias("said_by"), "digest"]
        repeats = rows.groupBy(*same).agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
        rows = rows.select("*", same[1]).join(repeats, ["conversation", "said_by", "digest"], "left")
        fault = (F.when(visible == "", "blank").when(F.col("at") > F.col("first"), "duplicate")
                 .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))
        self.turns = rows.select("conversation", "turn", "role", "text", "at", fault.alias("fault"))
        self._solve()

    def _solve(self) -> None:
        initial = F.left("role", F.lit(1))
        initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
        code = (F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), F.translate(initial, SOUND, DEAD)).otherwise(initial))
        # numbers of turns follow their order, so a run of numbers is a run of turns
        codes = self.turns.select("conversation", F.floor(F.col("at") / SEGMENT).alias("segment"), "at", code.alias("code"), initial.alias("initial"))
        segments = codes.groupBy("conversation", "segment").agg(F.sort_array(F.collect_list(F.struct("at", "code", "initial"))).alias("t"))
        initials = F.array_join("t.initial", "")
        segments = segments.select("conversation", "segment", F.col("t.at").alias("turns"), F.array_join("t.code", "").alias("codes"), initials.alias("initials"))
        within = Window.partitionBy("conversation").orderBy("segment")
        segments = segments.select("*", F.right(F.lag("initials").over(within), F.lit(1)).alias("before"), F.lead("segment").over(within).isNull().alias("last"))
        self.segments = segments = materialize(segments, f"{self.folder}/segments")
        kind = segments.schema["conversation"].dataType.simpleString()
        options = segments.select("conversation", "segment", "codes", F.col("before").isNull(), "last").mapInArrow(
            _options, f"conversation {kind}, segment long, start int, end int, cost long, place int, audit string")
        options = materialize(options, f"{self.folder}/options")
        listed = options.groupBy("conversation").agg(F.collect_list(F.struct("segment", "start", "end", "cost", "place")).alias("options"))
        chosen = listed.mapInArrow(_chosen, f"conversation {kind}, segment long, start int, end int")
        self.edits = materialize(options.join(chosen, ["conversation", "segment", "start", "end"]), f"{self.folder}/edits")

    def conversations(self) -> DataFrame:
        """One row for each conversation: gaps, blank, duplicate, truncated, illegal, cost, audit.

        `gaps` counts the numbers missing between the first and the last turn, `illegal` the
        neighbouring turns whose roles cannot follow each other, and `audit` has the edits' initials.
        """
        count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
        faults = self.turns.groupBy("conversation").agg(gaps, *map(count, ("blank", "duplicate", "truncated")))
        initials = F.concat(F.coalesce("before", F.lit("")), "initials")
        pairs = F.transform(F.sequence(F.lit(1), F.length(initials)), lambda i: F.substring(initials, i, F.lit(2)))
        illegal = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au"))).cast("long")
        wrong = self.segments.groupBy("conversation").agg(F.sum(illegal).alias("illegal"))
        parts = F.transform(F.sort_array(F.collect_list(F.struct("segment", "audit"))), lambda x: x["audit"])
        repairs = self.edits.groupBy("conversation").agg(F.sum("cost").alias("cost"), F.array_join(parts, "").alias("audit"))
        return faults.join(wrong, "conversation").join(repairs, "conversation").withColumnRenamed("conversation", self.id_column)

    def repaired_turns(self) -> DataFrame:
        """The turns of the repaired conversations: id, segment and place to sort by, role, text."""
        kind = self.edits.schema["conversation"].dataType.simpleString()
        edits = self.edits.join(self.segments.select("conversation", "segment", "codes", "turns"), ["conversation", "segment"])
        left = edits.mapInArrow(_written, f"conversation {kind}, segment long, place int, at long, new_role string")
        said = self.turns.select("at", "role", "text")
        kept = left.where("at is not null").join(said, "at").select("conversation", "segment", "place", F.coalesce("new_role", "role").alias("role"), "text")
        new = left.where("at is null").select("conversation", "segment", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
        return kept.union(new).withColumnRenamed("conversation", self.id_column)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted lines to a digest for each conversation, holding no more than a batch."""
    open_id, digest = None, None
    for batch in batches:
        ids, found = [], []
        for conversation, line in zip(batch["conversation"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if digest is None or conversation != open_id:
                if digest is not None:
                    ids.append(open_id)
                    found.append(digest.hexdigest())
                open_id, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line)
        kind = batch["conversation"].type
        yield pa.record_batch([pa.array(ids, kind), pa.array(found, pa.string())], names=["conversation", "sha256"])
    if digest is not None:
        yield pa.record_batch([pa.array([open_id], kind), pa.array([digest.hexdigest()])], names=["conversation", "sha256"])


def text_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's repaired turns, written as role:text on lines of their own."""
    line: Column = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).cast("binary")
    lines = turns.select(F.col(f"`{conversation}`").alias("conversation"), "segment", "place", line.alias("line"))
    kind = lines.schema["conversation"].dataType.simpleString()
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "segment", "place").select("conversation", "line")
    return lines.mapInArrow(_digests, f"conversation {kind}, sha256 string").withColumnRenamed("conversation", conversation)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for each id in `conversations` (conv_id).

    Conversations without turns have no faults, an empty repair and the digest of an empty text.
    """
    repair = Repair(turns)
    known = conversations.select("conv_id").distinct().join(repair.conversations(), "conv_id", "left")
    known = known.join(text_digests(repair.repaired_turns()), "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return known.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", empty).alias("repaired_sha256"))
