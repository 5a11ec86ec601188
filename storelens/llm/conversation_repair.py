"""Cheapest repair of damaged conversations.

A conversation is right if it is empty or an optional system turn is followed
by pairs of a user and an assistant turn.  Turns may be kept, given another
role, deleted or inserted, each at a price.  An item says how many turns are
read and which turn came last; a deduction adds one edit to an item, or joins
two items that follow each other.  Both make an item's weight (cost, then the
letters of its edits) no lighter, so an agenda that always takes the lightest
item settles each at its least weight (Knuth's generalisation of Dijkstra's
algorithm), and the search ends when the goal does.

The turns are sorted over all tasks and cut into pieces of bounded size.  Each
piece is solved for every state it may start in, and pieces are then joined,
so a very long conversation is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored

#: What the edits cost; a truncated turn that stays costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: The last turn so far: none, or the initial of its role.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
FOLLOWS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: A turn that must go, and one whose role has no place in a conversation.
UNUSABLE, UNKNOWN = "-", "x"

#: Turns of one piece: two to this power.
PIECE_BITS = 11

SPACE = " \t\n\x0b\f\r"


@lru_cache(maxsize=100_000)
def lightest(turns: str, before: str, to_end: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a piece that starts after ``before``: last turn -> cost and edits.

    ``turns`` has a letter per turn: the initial of its role, a capital if the
    turn is truncated.  With ``to_end`` only the best complete end is found.
    Of equally cheap edits the first in the alphabet are taken.
    """
    agenda, settled, ends = [(0, 0, "", before)], set(), {}
    while agenda:
        cost, read, edits, last = heappop(agenda)
        if (read, last) in settled:
            continue
        settled.add((read, last))
        if read == len(turns):
            if not to_end:
                ends[last] = cost, edits
            elif last in COMPLETE:
                return {last: (cost, edits)}
        else:
            turn = turns[read]
            heappush(agenda, (cost + DELETE, read + 1, edits + "D", last))
            if turn != UNUSABLE:
                stays = cost + TRUNCATED * turn.isupper()
                for role in FOLLOWS[last]:
                    if turn.lower() == role:
                        heappush(agenda, (stays + KEEP, read + 1, edits + "K", role))
                    elif role in ROLES:
                        heappush(agenda, (stays + REROLE, read + 1, edits + "R", role))
        for role in FOLLOWS[last]:
            if role in ROLES:
                heappush(agenda, (cost + INSERT, read, edits + "I", role))
    return ends


def joined(pieces: list[list[dict]]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of a whole conversation, and for each piece what came before it and its edits.

    ``pieces`` holds for each piece its solutions (before, last, cost, edits).
    Neighbours are joined in pairs until one piece is left.
    """
    spans = [{(s["before"], s["last"]): (s["cost"], s["edits"], ((s["before"], s["edits"]),)) for s in piece} for piece in pieces]
    while len(spans) > 1:
        paired = []
        for left, right in zip(spans[::2], spans[1::2], strict=False):
            best = {}
            for (before, middle), (cost, edits, parts) in left.items():
                for (start, last), (more, further, rest) in right.items():
                    if start == middle:
                        both = cost + more, edits + further, parts + rest
                        best[before, last] = min(best.get((before, last), both), both)
            paired.append(best)
        spans = paired + spans[len(paired) * 2 :]
    cost, _, parts = min(v for (before, last), v in spans[0].items() if before == START and last in COMPLETE)
    return cost, list(parts)


def steps(turns: str, before: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """The repaired turns: which turn of the piece each is (none: inserted) and its new role (none: its own)."""
    read = 0
    for edit in edits:
        if edit == "K":
            before = turns[read].lower()
        elif edit != "D":
            before = FOLLOWS[before][-1]
        if edit != "D":
            yield (None if edit == "I" else read), (None if edit == "K" else ROLES[before])
        read += edit != "I"


def _initial(role: Column) -> Column:
    """The first letter of a role that may occur in a conversation."""
    return F.when(F.left(role, F.lit(1)).isin(SYSTEM, USER, ASSISTANT), F.left(role, F.lit(1))).otherwise(UNKNOWN)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, with their place over the whole table and their first fault.

    Adds ``place``, ``piece`` (a bounded number of places) and ``fault``:
    blank, duplicate (role and text were seen earlier in the conversation),
    truncated (the text does not end in a full stop, an exclamation or a
    question mark) or null.
    """
    order, same = ["conv_id", "turn", "role", "text"], ["conv_id", "said", "check"]
    filled = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    flaw = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    placed = stored(
        filled.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*order, flaw.alias("flaw"), F.xxhash64("role", "text").alias("said"), F.hash("role", "text").alias("check"), F.monotonically_increasing_id().alias("place")),
        "turns",
    )
    firsts = placed.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    fault = F.when((F.col("place") > F.col("first")) & ~F.col("flaw").eqNullSafe("blank"), "duplicate").otherwise(F.col("flaw"))
    return placed.join(stored(firsts.drop("times"), "repeated"), same, "left").select(*order, "place", F.shiftright("place", PIECE_BITS).alias("piece"), fault.alias("fault"))


def _solve(pieces: DataFrame) -> DataFrame:
    """Solutions of every piece (conv_id, piece, turns, opens, closes) for each state it may start in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for turns, opens, closes in zip(*(batch.column(c).to_pylist() for c in ("turns", "opens", "closes")), strict=True):
                ways = ((before, lightest(turns, before, closes)) for before in ([START] if opens else FOLLOWS))
                found.append([{"before": b, "last": last, "cost": cost, "edits": edits} for b, ends in ways for last, (cost, edits) in ends.items()])
            kind = pa.list_(pa.struct({"before": pa.string(), "last": pa.string(), "cost": pa.int64(), "edits": pa.string()}))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(found, kind)], ["conv_id", "piece", "turns", "ways"])

    key = pieces.schema["conv_id"].dataType.simpleString()
    return pieces.mapInArrow(run, f"conv_id {key}, piece long, turns string, ways array<struct<before:string,last:string,cost:long,edits:string>>")


def _choose(conversations: DataFrame) -> DataFrame:
    """The cheapest way through the pieces of each conversation: its cost, edits, and the steps of every piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, audits, taken = [], [], []
            for pieces in batch.column(1).to_pylist():
                cost, parts = joined([p["ways"] for p in pieces])
                costs.append(cost)
                audits.append("".join(edits for _, edits in parts))
                taken.append([{"piece": p["piece"], "steps": [{"row": r, "role": role} for r, role in steps(p["turns"], *part)]} for p, part in zip(pieces, parts, strict=True)])
            kind = pa.list_(pa.struct({"piece": pa.int64(), "steps": pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(taken, kind)], ["conv_id", "cost", "audit", "pieces"])

    key = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(run, f"conv_id {key}, cost long, audit string, pieces array<struct<piece:long,steps:array<struct<row:int,role:string>>>>")


def find_repairs(ordered: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation of ``ordered_turns``: conv_id, cost, audit and pieces."""
    initial = _initial(F.col("role"))
    letter = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), UNUSABLE).otherwise(initial)
    rows = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    pieces = ordered.groupBy("conv_id", "piece").agg(F.array_join(F.transform(rows, lambda r: r["letter"]), "").alias("turns"))
    ends = pieces.groupBy("conv_id").agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
    marked = pieces.join(ends, "conv_id").select("conv_id", "piece", "turns", (F.col("piece") == F.col("low")).alias("opens"), (F.col("piece") == F.col("high")).alias("closes"))
    solved = _solve(marked).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "turns", "ways"))).alias("pieces"))
    return _choose(solved)


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of each piece after its repair: conv_id, piece and ``turns`` (role, text)."""
    rows = F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("rows")
    taken = repairs.select("conv_id", F.inline("pieces"))
    turn = lambda s: F.struct(F.coalesce(s["role"], F.get("rows", s["row"])["role"]).alias("role"), F.coalesce(F.get("rows", s["row"])["text"], F.lit("")).alias("text"))
    return ordered.groupBy("conv_id", "piece").agg(rows).join(taken, ["conv_id", "piece"]).select("conv_id", "piece", F.transform("steps", turn).alias("turns"))


def _illegal_neighbours(ordered: DataFrame) -> DataFrame:
    """Per conversation, how many turns follow one that they may not follow: conv_id and illegal."""
    letters = F.array_sort(F.collect_list(F.struct("place", _initial(F.col("role")).alias("letter"))))
    strings = ordered.groupBy("conv_id", "piece").agg(F.array_join(F.transform(letters, lambda r: r["letter"]), "").alias("letters"))
    whole = strings.groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "letters"))), lambda p: p["letters"]), "").alias("letters"))
    legal = F.size(F.regexp_extract_all("letters", F.lit("(?=su|ua|au)."), F.lit(0)))
    return whole.select("conv_id", (F.length("letters") - 1 - legal).cast("long").alias("illegal"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, its cheapest repair and a digest of the result.

    ``turns`` has conv_id, turn, role and text; turns are taken by ``turn``
    (nulls first), then role and text.  Null roles and texts are empty; rows
    without a conv_id are left out.  One row for each conv_id of
    ``conversations``, also if no turn of it is left: conv_id, gaps (numbers
    missing between the first and the last turn), blank, duplicate and
    truncated turns by their first fault, illegal (turns whose role may not
    follow the one before), cost, audit (a letter per edit: Keep, Rerole,
    Delete, Insert) and repaired_sha256, over lines ``role:text``.
    """
    ordered = ordered_turns(turns)
    repairs = stored(find_repairs(ordered), "repairs")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = ordered.groupBy("conv_id").agg(*map(count, ("blank", "duplicate", "truncated")))
    numbers = ordered.where("turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    parts = repaired_turns(ordered, repairs).where(F.size("turns") > 0).select("conv_id", "piece", lines.alias("lines")).groupBy("conv_id")
    texts = parts.agg(F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "lines"))), lambda p: p["lines"]), "\n"), 256).alias("digest"))
    report = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
    for part in (gaps, faults, _illegal_neighbours(ordered), repairs.select("conv_id", "cost", "audit"), texts):
        report = report.join(part, "conv_id", "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return report.select(
        "conv_id",
        *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
