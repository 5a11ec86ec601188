"""Stretches of a text that repeat themselves, word by word, with a fixed period.

A run is a stretch of words that repeats with a period at least twice and that
no neighbouring word extends.  Every run holds a Lyndon root: a repeated part
that comes before all its own suffixes in an order of words or in the reversed
order, and that is the longest such word where it starts.  So each place gives
two candidates, and each candidate is extended to both sides by longest common
extensions (LCE).  These are lowest common ancestors in suffix trees, built by
Ukkonen's algorithm, of the words and of their reversal; a tour of each tree
and a table of range minima answer them in constant time.

Words further apart than they repeat cannot be in a run.  Such words are found
from hashes of six words for a whole block of texts at once, and trees are
built only over the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.text_arrays import WordHasher, blocks, mix, text_buffer

#: Words of the shortest run.
SHORTEST = 12
#: Every run of ``SHORTEST`` words repeats so many words in a row.
REPEATED = SHORTEST // 2


def suffix_tree(words: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and what each has in common with the one before it.

    ``words`` are numbers below their count; a closing word that differs from
    all others is added.  The tree is built by Ukkonen's algorithm and toured
    once.  Between two leaves the tour passes their lowest common ancestor.
    """
    text = [*words, -1]
    size = len(text)
    starts, ends, links, below = [0], [0], [0], [{}]  # per node: its edge, its suffix link and its children by first word
    node, edge, length, waiting = 0, 0, 0, 0
    for at, word in enumerate(text):
        waiting, unlinked = waiting + 1, 0
        while waiting:
            if not length:
                edge = at
            child = below[node].get(text[edge])
            if child is None:
                below[node][text[edge]] = len(starts)
                starts.append(at), ends.append(size), links.append(0), below.append(None)
                if unlinked:
                    links[unlinked] = node
                unlinked = node
            else:
                span = min(ends[child], at + 1) - starts[child]
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if text[starts[child] + length] == word:
                    if unlinked:
                        links[unlinked] = node
                    length += 1
                    break
                middle = len(starts)
                starts.append(starts[child]), ends.append(starts[child] + length), links.append(0), below.append({text[starts[child] + length]: child, word: middle + 1})
                below[node][text[edge]] = middle
                starts[child] += length
                starts.append(at), ends.append(size), links.append(0), below.append(None)
                if unlinked:
                    links[unlinked] = middle
                unlinked = middle
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length, edge = length - 1, at - waiting + 1
    suffixes, common, shared = [], [], 0
    tour = [(0, 0)]
    while tour:
        node, depth = tour.pop()
        if node < 0:  # on the way up, past the ancestor of what came before and what follows
            shared = min(shared, depth)
        elif below[node] is None:
            suffixes.append(size - depth - size + starts[node])
            common.append(shared)
            shared = size
        else:
            depth += ends[node] - starts[node]
            for first, child in sorted(below[node].items(), reverse=True):
                tour += (child, depth), (-1, depth)
    return np.array(suffixes), np.array(common)


class Extensions:
    """Longest common extensions between any two places of a sequence of words."""

    def __init__(self, words: np.ndarray):
        self.suffixes, common = suffix_tree(words.tolist())
        self.place = np.empty(len(self.suffixes), dtype=np.int64)
        self.place[self.suffixes] = np.arange(len(self.suffixes))
        self.minima = [common.astype(np.int32)]
        while 2 << len(self.minima) - 1 <= len(common):
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, for different places."""
        a, b = self.place[a], self.place[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return out


def _next_smaller(places: list[int]) -> np.ndarray:
    """For each place the next one to its right that is smaller (the end if none is)."""
    out, open_ = np.full(len(places), len(places)), []
    for i, place in enumerate(places):
        while open_ and places[open_[-1]] > place:
            out[open_.pop()] = i
        open_.append(i)
    return out


def runs_of(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs of at least ``shortest`` words: start, length, period, by start and period."""
    words = np.unique(words, return_inverse=True)[1]
    n = len(words)
    forward, backward = Extensions(words), Extensions(words[::-1])
    first = np.tile(np.arange(n), 2)
    # The longest Lyndon word from a place ends before the next suffix that is smaller; the closing word takes part in both orders.
    second = np.concatenate([_next_smaller((sign * forward.place).tolist())[:n] for sign in (1, -1)])
    inside = second < n
    first, second = first[inside], second[inside]
    right = forward(first, second)
    left = np.where(first > 0, backward(n - first, n - second), 0)
    found = np.stack([first - left, second + right - first + left, second - first], 1)
    found = found[found[:, 1] >= np.maximum(shortest, 2 * found[:, 2])]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def repeating_parts(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Parts of the texts outside which no run can be: start and end word.

    In a run of period q, q - 5 or more places in a row are followed by the
    same six words at most q words later.  Places for which the next such six
    words are further away are dropped until none is left to drop.
    """
    count = len(hashes) - REPEATED + 1
    if count <= 1:
        return np.zeros((0, 2), dtype=np.int64)
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    six = text[:count].astype(np.uint64)
    for k in range(REPEATED):
        six = mix(six + hashes[k : k + count] + np.uint64(k + 1))
    order = np.argsort(six, kind="stable")
    same = six[order[1:]] == six[order[:-1]]
    at, distance = order[:-1][same], np.diff(order)[same]
    inside = text[at + distance + REPEATED - 1] == text[at]
    at, distance = at[inside], distance[inside]
    order = np.argsort(at)
    at, distance = at[order], distance[order]
    while len(at):
        cuts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        row = np.diff(np.append(cuts, len(at)))
        near = distance <= np.repeat(row, row) + REPEATED - 1
        if near.all():
            break
        at, distance = at[near], distance[near]
    if not len(at):
        return np.zeros((0, 2), dtype=np.int64)
    starts, ends = at[cuts], at[cuts] + 2 * (row + REPEATED - 1)  # the longest period that fits, after the last place
    ends = np.maximum.accumulate(np.minimum(ends, rows[text[starts] + 1]))
    apart = np.flatnonzero(np.append(True, starts[1:] >= ends[:-1]))
    return np.stack([starts[apart], np.append(ends[apart[1:] - 1], ends[-1])], 1)


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without what runs say again, joined by single spaces."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def find_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text with each run said once.

    Words are cut at ASCII white space and compared exactly.  A run has at
    least twelve words and at least two periods.  Returns per row doc_id,
    ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``: the words left when what follows the first period of each
    run is dropped, joined by one space.  Null and empty texts have no runs and
    collapse to an empty text.  Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(any_case=False)
        for batch in batches:
            for part in blocks(batch, "text"):
                data, offsets = text_buffer(part.column(1))
                hashes, _, _, rows = hasher.words(data, offsets)
                found: list[list[np.ndarray]] = [[] for _ in range(part.num_rows)]
                for start, end in repeating_parts(hashes, rows).tolist():
                    row = int(np.searchsorted(rows, start, "right")) - 1
                    found[row].append(runs_of(hashes[start:end]) + [start - rows[row], 0, 0])
                runs = [np.concatenate([np.zeros((0, 3), np.int64), *x]) for x in found]
                raw = data.tobytes()
                texts = [_collapsed(raw[a:b].split(), r) for a, b, r in zip(offsets[:-1].tolist(), offsets[1:].tolist(), runs, strict=True)]
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                values = np.concatenate(runs)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(values[:, k].copy()) for k in range(3)], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is the one with most words, then the first, then the one
    of the smallest period; without runs its columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
