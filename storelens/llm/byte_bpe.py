"""Byte-level BPE: encode whole texts to token ids and decode them again.

Texts are cut into pre-tokens without a regular expression.  Every code point
has a class (letter, number, white space, other); a small automaton over the
classes says where a pre-token starts.  Each code point is a function from
state to state, and since composing functions is associative, the states of a
whole block follow from a blocked prefix scan of numpy look-ups.  Pre-tokens
are then merged pair by pair, lowest rank first, with a cache per worker.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.text_arrays import BLOCK_BYTES, blocks, text_buffer

RANK_FILE = "byte_bpe_50k.tiktoken"

#: Merged pre-tokens that one worker remembers before it starts afresh.
CACHE_ENTRIES = 300_000

#: Pre-tokens of more bytes are merged with a heap and not remembered.
LONG_PIECE = 128

#: Stands for a pair that cannot merge; above every token id.
NO_PAIR = 1 << 40

# Classes of code points.
LETTER, NUMBER, OTHER, SPACE, BLANK = range(5)
# Symbols of the automaton; white space is told apart by what follows it.
SHORT, LONG, INNER, LAST_BLANK, LAST_SPACE = 3, 4, 5, 6, 7
# States: what the code point just read belongs to.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, PREFIX, IN_SPACE, ONE_LEFT, TWO_LEFT = range(8)

@lru_cache(1)
def code_point_classes() -> np.ndarray:
    """The class of every code point, in the Unicode version that tiktoken has."""
    everything = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    single_bytes = {bytes([i]): i for i in range(256)}
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        members = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        table[[ord(c) for c in bytes(members.encode_ordinary(everything)).decode()]] = kind
    table[0x20] = BLANK
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token starts at this code point."""
    if symbol == LETTER:
        if state == TWO_LEFT:
            return ONE_LEFT, False
        if state == ONE_LEFT:
            return START, False
        return IN_LETTERS, state not in (IN_LETTERS, PREFIX)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, PREFIX)
    if symbol in (OTHER, SHORT, LONG):
        if state in (IN_OTHERS, PREFIX) or symbol == OTHER:
            return IN_OTHERS, state not in (IN_OTHERS, PREFIX)
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == INNER:
        return IN_SPACE, state != IN_SPACE
    return (PREFIX if symbol == LAST_BLANK else START), True


@lru_cache(1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number per symbol, composition table, function values, start flags.

    Symbols from 8 on are the same symbols at the first code point of a text.
    """
    steps = [[_step(s, k) for s in range(8)] for k in range(8)]
    given = [tuple(s for s, _ in row) for row in steps]
    given += [(row[START][0],) * 8 for row in steps]
    found = list(dict.fromkeys(given))
    for f in found:  # grows until every composition is known
        for g in given:
            if (h := tuple(g[s] for s in f)) not in found:
                found.append(h)
    number = {f: i for i, f in enumerate(found)}
    both = np.array([[number[tuple(g[s] for s in f)] for g in found] for f in found], dtype=np.uint8)
    starts = np.array([[row[s][1] for row in steps] + [True] * 8 for s in range(8)], dtype=bool)
    return np.array([number[f] for f in given], dtype=np.uint8), both, np.array(found, dtype=np.uint8), starts


def prefix_compositions(functions: np.ndarray, both: np.ndarray, width: int = 256) -> np.ndarray:
    """Composition of each function with all before it, by a blocked scan."""
    n, size = len(functions), len(both)
    flat = both.ravel()
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = both[out[i - 1], out[i]]
        return out
    rows = -(-n // width)
    grid = np.zeros(rows * width, dtype=np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for i in range(1, width):
        grid[i] = flat[grid[i - 1].astype(np.int32) * size + grid[i]]
    before = prefix_compositions(grid[-1], both, width)[:-1].astype(np.int32) * size
    for i in range(width):
        grid[i, 1:] = flat[before + grid[i, 1:]]
    return grid.T.ravel()[:n]


def pre_token_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in concatenated texts; ``first``: starts of non-empty texts."""
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    kinds = code_point_classes()[points]
    space = kinds >= SPACE
    ends = np.append(first[1:], n) - 1
    follows = np.empty(n, dtype=bool)  # the next code point of the text is no white space
    follows[:-1] = ~space[1:]
    follows[ends] = False
    symbols = np.where(space, np.where(follows, np.where(kinds == BLANK, LAST_BLANK, LAST_SPACE), INNER), kinds).astype(np.uint8)
    marks = np.flatnonzero(points == 0x27)
    if len(marks):
        room = ends[np.searchsorted(first, marks, "right") - 1] - marks
        one = np.where(room >= 1, points[np.minimum(marks + 1, n - 1)], 0)
        two = np.where(room >= 2, points[np.minimum(marks + 2, n - 1)], 0)
        symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        for a, b in ("re", "ve", "ll"):
            symbols[marks[(one == ord(a)) & (two == ord(b))]] = LONG
    symbols[first] += 8
    numbers, both, values, starts = automaton()
    states = values[prefix_compositions(numbers[symbols], both), START]
    before = np.zeros(n, dtype=np.uint8)
    before[1:] = states[:-1]
    return np.flatnonzero(starts.ravel()[before * np.uint8(16) + symbols])


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to id, from a rank file (by default that in ``TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def pair_table(ranks: dict[bytes, int]) -> dict[int, int]:
    """Merged id of each pair of ids that can merge, keyed ``left << 20 | right``."""
    return {
        ranks[token[:i]] << 20 | ranks[token[i:]]: rank
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }


def merge(piece: bytes, ranks: dict[bytes, int], single: list[int], merged: dict[int, int]) -> list[int]:
    """Token ids of one pre-token: merge the leftmost pair of lowest rank until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    get = merged.get
    parts = [single[c] for c in piece]
    pairs = [get(a << 20 | b, NO_PAIR) for a, b in zip(parts, parts[1:], strict=False)]
    while pairs and (low := min(pairs)) < NO_PAIR:
        i = pairs.index(low)
        parts[i] = low
        del parts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = get(low << 20 | parts[i + 1], NO_PAIR)
        if i:
            pairs[i - 1] = get(parts[i - 1] << 20 | low, NO_PAIR)
    return parts


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge`` with a heap and linked neighbours, for words of any length."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts at i

    def pair(i: int) -> int | None:
        return ranks.get(piece[i : end[end[i]]]) if end[i] < n else None

    heap = [(rank, i, end[end[i]]) for i in range(n - 1) if (rank := pair(i)) is not None]
    heapify(heap)
    gone = bytearray(n + 1)
    while heap:
        _, i, stop = heappop(heap)
        if gone[i] or end[i] >= n or end[end[i]] != stop:
            continue
        gone[end[i]] = 1
        end[i] = stop
        if stop < n:
            before[stop] = i
        for j in (before[i], i):
            if j >= 0 and (rank := pair(j)) is not None:
                heappush(heap, (rank, j, end[end[j]]))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class PairMerger(dict):
    """Pre-token to its token ids as packed 32-bit integers, merged on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.pairs = ranks, pair_table(ranks)
        self.single = [ranks[bytes([i])] for i in range(256)]

    def __missing__(self, piece: bytes) -> bytes:
        ids = array("i", merge(piece, self.ranks, self.single, self.pairs)).tobytes()
        if len(piece) <= LONG_PIECE:
            self[piece] = ids
        return ids

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with their row bounds, and pre-token starts (bytes) with theirs."""
        if len(self) > CACHE_ENTRIES:
            self.clear()
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # byte position of each code point
        first = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
        starts = at[pre_token_starts(points, np.searchsorted(at, first))]
        cuts = [*starts.tolist(), len(raw)]
        merged = [self[raw[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)]
        counts = np.zeros(len(merged) + 1, dtype=np.int64)
        np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged)) // 4, out=counts[1:])
        rows = np.searchsorted(starts, offsets)
        return np.frombuffer(b"".join(merged), np.int32), counts[rows], starts, rows


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32)))


def encode(docs: DataFrame, key: str = "doc_id", text: str = "text", rank_file: str | None = None) -> DataFrame:
    """Token ids of every whole text.

    Returns ``key``, ``token_ids`` (array of int) and ``piece_starts``, the
    byte offset of each pre-token in its text.  A null or empty text gives
    empty arrays; repeated rows stay.  Each text is encoded on its own, so
    nothing is shuffled.
    """
    fields = [docs.select(F.col(key)).schema[0], *(T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("token_ids", "piece_starts"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = PairMerger(read_ranks(rank_file))
        for batch in batches:
            for part in blocks(batch, "text", BLOCK_BYTES):
                data, offsets = text_buffer(part.column(1))
                ids, bounds, starts, rows = merger.encode(data, offsets)
                starts = starts - np.repeat(offsets[:-1], np.diff(rows))
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(ids, bounds), _lists(starts, rows)], [key, "token_ids", "piece_starts"])

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(run, T.StructType(fields))


def decode(tokens: DataFrame, ids: str = "token_ids", rank_file: str | None = None) -> DataFrame:
    """Adds ``decoded``, the bytes that the token ids stand for (null ids: null)."""

    @F.arrow_udf(T.BinaryType())
    def joined(column: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(rank_file)
        bounds = column.offsets.to_pylist()
        values = column.values.to_numpy(zero_copy_only=False)
        texts = [b"".join(map(vocabulary.__getitem__, values[a:b].tolist())) for a, b in zip(bounds, bounds[1:], strict=False)]
        return pa.array(texts, pa.binary(), mask=np.asarray(column.is_null()) if column.null_count else None)

    return tokens.withColumn("decoded", joined(F.col(ids)))


@lru_cache(2)
def _vocabulary(rank_file: str | None) -> list[bytes]:
    ranks = read_ranks(rank_file)
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document: token count and digests of its ids and of the decoded bytes."""
    ids = F.col("token_ids")
    return decode(encode(docs, rank_file=rank_file), rank_file=rank_file).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.size("piece_starts").cast("long").alias("n_pieces"),
    )
