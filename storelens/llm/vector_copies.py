"""Near-duplicate embeddings by lattice hashing.

Vectors of length one are turned at random and cut into pieces of eight
numbers; each piece is one table and falls in a cell of the E8 lattice.  What
two similar vectors differ by is spread over all pieces, so in some of them
they lie close together.  A vector is at home in its own cell and a guest in
the nearest neighbouring ones; two vectors are compared where one is at home.
The cosine of every pair that meets is computed in double precision.

Equal vectors are one node, however many rows they have.  Crowded cells are
split into pairs of blocks.  Tasks report a number of links for each node and
the links that join groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.jaccard_join import connected
from storelens.llm.storage import stored
from storelens.llm.text_arrays import mix

COSINE = 0.93

#: Pieces of eight numbers that are hashed, and the neighbouring cells a vector visits in each.
TABLES = 8
NEIGHBOURS = 6
#: Standard deviation of a hashed number; cells are one unit of volume.
SPREAD = 1.0

#: Members of a cell in one block, and rows that are compared at once.
BLOCK_MEMBERS = 512
CHUNK_ROWS = 4096

#: Vectors and projections are rounded to this grain, so that their products are exact and every task finds the same cells.
GRAIN = 1 << 20


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of the E8 lattice to its nearest neighbours."""
    whole = np.zeros((112, 8))
    for row, ((i, j), signs) in zip(whole, product(combinations(range(8), 2), product((1, -1), repeat=2)), strict=True):
        row[[i, j]] = signs
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if np.prod(s) > 0])
    return np.concatenate([whole, halves])


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2)
    rest = (x - near)[odd]
    worst = np.abs(rest).argmax(1)
    near[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice: even points, or such points moved by a half."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    return np.where(((x - whole) ** 2).sum(1, keepdims=True) <= ((x - half) ** 2).sum(1, keepdims=True), whole, half)


class LatticeHasher:
    """Cells of vectors: the own one first, then its neighbours, for every table."""

    def __init__(self):
        self.steps = _shortest_vectors()
        self.turns: dict[int, np.ndarray] = {}

    def _turn(self, size: int) -> np.ndarray:
        if size not in self.turns:
            rng, parts = np.random.default_rng(size), []
            while sum(p.shape[1] for p in parts) < 8 * TABLES:
                parts.append(np.linalg.qr(rng.standard_normal((size, min(size, 8 * TABLES))))[0])
            turn = np.concatenate(parts, 1)[:, : 8 * TABLES]
            self.turns[size] = np.rint(turn * (size**0.5 * SPREAD * GRAIN)) / GRAIN
        return self.turns[size]

    def cells(self, units: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Cell numbers (row, table, 1 + neighbour) of vectors of length one; labels keep to themselves."""
        pieces = (np.rint(units * GRAIN) / GRAIN @ self._turn(units.shape[1])).reshape(-1, 8)
        home = nearest_point(pieces)
        toward = (pieces - home) @ self.steps.T
        nearest = np.argpartition(-toward, NEIGHBOURS, 1)[:, :NEIGHBOURS]
        points = np.concatenate([home[:, None], home[:, None] + self.steps[nearest]], 1)
        start = np.repeat(mix(labels.astype(np.int64).view(np.uint64) + np.uint64(units.shape[1] << 40)), TABLES)
        number = mix(start + np.tile(np.arange(TABLES, dtype=np.uint64), len(units)))[:, None]
        for k in range(8):
            number = mix(number + np.rint(2 * points[:, :, k]).astype(np.int64).view(np.uint64))
        return number.view(np.int64).reshape(len(units), TABLES, -1)


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors scaled to length one, by size: row numbers and a matrix."""
    sizes = np.diff(column.offsets.to_numpy())
    values, starts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()[:-1]
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        x = values[starts[rows][:, None] + np.arange(size)].astype(np.float64)
        x /= np.abs(x).max(1, keepdims=True)
        yield rows, x / np.sqrt((x * x).sum(1, keepdims=True))


def _memberships(nodes: DataFrame) -> DataFrame:
    """Every cell that a node visits: cell, node and whether it is at home there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = LatticeHasher()
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                names, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
                for rows, units in unit_vectors(part.column(2)):
                    cells = hasher.cells(units, labels[rows])
                    home = np.zeros(cells.shape, dtype=bool)
                    home[:, :, 0] = True
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells.ravel()), pa.array(np.repeat(names[rows], cells[0].size)), pa.array(home.ravel())], ["cell", "node", "home"]
                    )

    return nodes.select("node", "label", "vector").mapInArrow(run, "cell long, node long, home boolean")


class _Groups:
    """Which nodes are linked already, found by following each to the first of its group."""

    def __init__(self, size: int):
        self.first = list(range(size))

    def of(self, i: int) -> int:
        while self.first[i] != i:
            self.first[i] = i = self.first[self.first[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.of(i), self.of(j)
        self.first[max(i, j)] = min(i, j)
        return i != j


def compare(table: pa.Table, hasher: LatticeHasher, cosine: float) -> pa.RecordBatch:
    """Links between the rows of each cell, which follow each other in ``table``.

    Returns for each linked node how many rows it is linked with (``other``
    null) and pairs that join groups (``links`` 0).  A pair that meets in
    several cells counts in the first table, in the cell with the smaller number.
    """
    column = lambda name: table.column(name).to_numpy()
    cell, low, high, block, node, home, label, times = map(column, ("cell", "low", "high", "block", "node", "home", "label", "times"))
    found, groups, joins = np.zeros(len(node), dtype=np.int64), _Groups(len(node)), []
    names, same = np.unique(node, return_inverse=True)
    for rows, units in unit_vectors(table.column("vector").combine_chunks()):
        cells, hashed = np.zeros((len(rows), TABLES, NEIGHBOURS + 1), dtype=np.int64), np.zeros(len(rows), dtype=bool)
        i = np.arange(len(rows))
        for step in range(1, len(rows)):
            i = i[: np.searchsorted(i, len(rows) - step)]
            a, b = rows[i], rows[i + step]
            i = i[(cell[a] == cell[b]) & (low[a] == low[b]) & (high[a] == high[b])]
            if not len(i):
                break
            a, b = rows[i], rows[i + step]
            live = (home[a] | home[b]) & ((low[a] == high[a]) | (block[a] != block[b]))
            p = i[live]
            p = p[np.einsum("ij,ij->i", units[p], units[p + step]) >= cosine]
            if not len(p):
                continue
            new = np.unique(np.concatenate([p, p + step])[~hashed[np.concatenate([p, p + step])]])
            if len(new):  # only linked vectors need their cells again
                cells[new], hashed[new] = hasher.cells(units[new], label[rows[new]]), True
            mine, theirs = cells[p], cells[p + step]
            unmet = np.iinfo(np.int64).max
            at = np.minimum(
                np.where((mine[:, :, :1] == theirs).any(2), mine[:, :, 0], unmet), np.where((theirs[:, :, :1] == mine).any(2), theirs[:, :, 0], unmet)
            )
            first = at[np.arange(len(p)), (at != unmet).argmax(1)]
            p = p[first == cell[rows[p]]]
            a, b = rows[p], rows[p + step]
            np.add.at(found, a, times[b])
            np.add.at(found, b, times[a])
            joins += [(node[x], node[y]) for x, y in zip(a.tolist(), b.tolist(), strict=True) if groups.join(int(same[x]), int(same[y]))]
    linked = np.flatnonzero(found)
    left, right = (np.array([j[k] for j in joins], dtype=np.int64) for k in (0, 1))
    other = pa.array(np.concatenate([np.zeros(len(linked), np.int64), right]), mask=np.arange(len(linked) + len(right)) < len(linked))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([node[linked], left])), pa.array(np.concatenate([found[linked], np.zeros(len(left), np.int64)])), other], ["node", "links", "other"]
    )


def find_links(nodes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between nodes (node, label, vector, times): node, links, other, as in ``compare``."""
    members = _memberships(nodes)
    crowded = members.groupBy("cell").agg(F.count("*").alias("members"), F.max("home").alias("used")).where("members > 1 AND used")
    crowded = stored(crowded.select("cell", F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int").alias("parts")), "cells")
    meetings = members.join(crowded, "cell").withColumn("block", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = meetings.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "cell", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "node", "home"
    )
    group = ["cell", "low", "high"]
    together = dealt.join(nodes, "node").repartition(*group).sortWithinPartitions(*group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, waiting = LatticeHasher(), None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            if waiting.num_rows >= CHUNK_ROWS:
                keys = np.stack([waiting.column(k).to_numpy() for k in group])
                ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
                if len(ends):
                    for part in _cut(waiting, ends):
                        yield compare(part, hasher, cosine)
                    waiting = waiting.slice(ends[-1])
        if waiting is not None:
            keys = np.stack([waiting.column(k).to_numpy() for k in group])
            for part in _cut(waiting, np.append(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, waiting.num_rows)):
                yield compare(part, hasher, cosine)

    return together.mapInArrow(run, "node long, links long, other long")


def _cut(table: pa.Table, ends: np.ndarray) -> Iterator[pa.Table]:
    """Parts of about ``CHUNK_ROWS`` rows that end where a group ends."""
    start = 0
    while start < ends[-1]:
        end = int(ends[max(np.searchsorted(ends, start + CHUNK_ROWS, "right") - 1, np.searchsorted(ends, start, "right"))])
        yield table.slice(start, end - start)
        start = end


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Groups of vectors of the same label that similar pairs connect.

    ``vectors`` has vec_id, embedding and label.  Two rows link when their
    labels are equal and their cosine is at least ``cosine``; pairs near that
    bound may be missed now and then.  Rows without a label, and vectors that
    are null, empty, zero or hold null or non-finite numbers, link with
    nothing, as do vectors of different sizes.  Repeated rows count as
    separate vectors.  Returns per row vec_id, n_links (other rows linked
    directly), component_id (the smallest vec_id reachable) and kept.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.col("label").isNotNull() & F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    node = F.when(usable, F.xxhash64("label", "embedding")).alias("node")
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), node)
    grouped = rows.where("node IS NOT NULL").groupBy("node").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("times"), F.min("vec_id").alias("smallest"))
    nodes = stored(grouped, "vectors")
    links = stored(find_links(nodes.drop("smallest"), cosine), "links")
    roots = connected(links.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "times", "smallest").join(totals, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = known.groupBy("root").agg(F.min("smallest").alias("component_id"))
    known = stored(known.join(smallest, "root").select("node", (F.col("times") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"), "groups")
    found = rows.select("vec_id", "node").join(known, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
