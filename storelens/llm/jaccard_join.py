"""Near-duplicate documents by an exact Jaccard join of word shingles.

Put the shingles of two similar sets in any order that both follow: the first
ones of each set, its prefix, must then have some in common, how many follows
from the similarity and the length of the prefix.  Several orders are used: a
document stays a candidate only while it shares enough of its prefix with
other texts under every one of them, and a pair is verified only if it meets
in all.  Every order puts frequent shingles last.  Equal sets are one node.

Documents that share a prefix shingle in the first order meet in the group of
the smallest of them; large groups are split into pairs of blocks.  A group
reports only the links that join parts not yet connected, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.expressions import before, let
from storelens.llm.key_filter import KeyFilter, admitted
from storelens.llm.storage import stored, stored_alone
from storelens.llm.text_arrays import WordHasher, blocks, distinct, mix, text_buffer

WORDS = 3
PERCENT = 90
ORDERS = 3

#: One in so many members of a set is how far its prefix exceeds the shortest possible one.
SPARE = 20

#: Frequent shingles that are told apart from the rest, at most; the others are put in random order.
FREQUENT = 100_000
#: A shingle in fewer documents of one Arrow batch does not count as frequent there.
BATCH_REPEATS = 4

#: Shingles in one block of a group.
BLOCK_SHINGLES = 1_000_000


def needed_in_common(size: int) -> int:
    """Prefix shingles that a set shares at least with a similar one not smaller than ``size``."""
    return size // SPARE + 1


class Shingler:
    """Distinct shingle hashes of every text of a batch."""

    def __init__(self, words: int):
        self.words, self.hasher = words, WordHasher()

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        hashes, _, _, bounds = self.hasher.words(*text_buffer(texts))
        k = self.words
        joined = np.zeros(max(len(hashes) - k + 1, 0), dtype=np.uint64)
        for i in range(k):
            joined = mix(joined + hashes[i : i + len(joined)] + np.uint64(i + 1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= k:
                yield distinct(joined[a : b - k + 1])
            else:  # fewer words than a shingle: the whole sequence is one
                short = np.zeros(min(b - a, 1), dtype=np.uint64)
                for h in hashes[a:b]:
                    short = mix(short + h + np.uint64(b - a << 8))
                yield short


def _node(members: np.ndarray) -> int:
    """One number for a set: equal sets have equal numbers."""
    total = mix(members ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(members))
    return int(mix(np.array([total]))[0].view(np.int64))


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of the corpus, sorted, with the magnitude of their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *(s for part in blocks(batch, "text") for s in shingler.sets(part.column(0)))])
            found.sort()
            more = BATCH_REPEATS - 1
            often = distinct(found[more:][found[more:] == found[: max(len(found) - more, 0)]])
            counts = np.searchsorted(found, often, "right") - np.searchsorted(found, often)
            yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    shingles = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.log2(rows.column("n").to_numpy()[order] + 1).astype(np.uint64)


def _prefixes(docs: DataFrame, words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document its number of shingles, its node and its prefix in every order.

    Of equal sets in one Arrow batch only the first has prefixes, those of the others are empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    lists = [T.StructField(f"prefix{k}", T.ArrayType(T.LongType())) for k in range(ORDERS)]
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("node", T.LongType()), *lists])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, (known, magnitude) = Shingler(words), shared.value
        for batch in batches:
            seen = set()
            for part in blocks(batch, "text"):
                sizes, nodes, prefixes = [], [], [[] for _ in range(ORDERS)]
                for members in shingler.sets(part.column(1)):
                    sizes.append(len(members))
                    nodes.append(_node(members) if len(members) else None)
                    if nodes[-1] in seen:
                        for out in prefixes:
                            out.append(members[:0])
                        continue
                    seen.add(nodes[-1])
                    late = np.zeros(len(members), dtype=np.uint64)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, members), len(known) - 1)
                        late = np.where(known[at] == members, magnitude[at], np.uint64(0)) << np.uint64(58)
                    overlap = -(-percent * len(members) // 100)  # with any similar set
                    length = len(members) - overlap + needed_in_common(len(members))
                    for k, out in enumerate(prefixes):
                        places = late | mix(members + np.uint64(k + 1)) >> np.uint64(6)
                        out.append(members[np.argpartition(places, length - 1)[:length]] if length < len(members) else members)
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())]
                for out in prefixes:
                    ends = np.cumsum([0, *map(len, out)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out).view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return stored(docs.mapInArrow(run, schema), "prefixes")


def _meetings(nodes: DataFrame, prefix: str, percent: int) -> DataFrame:
    """Nodes that share enough prefix shingles with others: node and pivots.

    A shingle's pivot is the smallest node that has it.  The shingles are moved
    once, to find the pivots; most have no other node and end there.
    """
    having = Window.partitionBy("shingle")
    members = nodes.select("node", "n", F.explode(prefix).alias("shingle"))
    members = members.select("*", F.min("node").over(having).alias("pivot"), F.max("node").over(having).alias("last")).where("pivot < last")
    needed = F.floor(F.ceil(F.col("n") * percent / 100) / SPARE) + 1

    def kept(found: Column) -> Column:
        """Without the rarest pivots: two nodes together leave out fewer shingles than they must share."""
        earlier = before(F.transform(found, lambda x: x["shared"].cast("int")), lambda a, b: a + b)
        return F.filter(F.zip_with(found, earlier, lambda x, done: F.struct(x["pivot"].alias("pivot"), (2 * (done + x["shared"]) >= needed).alias("kept"))), lambda x: x["kept"])

    return (
        members.groupBy("node", "n", "pivot").agg(F.count_distinct("shingle").alias("shared"))
        .groupBy("node", "n").agg(F.sum("shared").alias("total"), F.array_sort(F.collect_list(F.struct("shared", "pivot"))).alias("found"))
        .where(F.col("total") >= needed)
        .select("node", "n", F.transform(let(F.col("found"), kept), lambda x: x["pivot"]).alias("pivots"))
    )


def _remaining(nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``nodes`` that are also in ``wanted``, and perhaps a few others."""
    known = KeyFilter(wanted)
    found = nodes.where(admitted(nodes, F.col("node"), known))
    return found.join(wanted, "node", "left_semi") if known.crowded else found


def _members(docs: DataFrame, words: int, nodes: DataFrame) -> DataFrame:
    """The shingles of (at least) the given nodes, found again in the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(KeyFilter(nodes.select("node")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for part in blocks(batch, "text"):
                sets = [members for members in shingler.sets(part.column(0)) if len(members)]
                names = np.array([_node(members) for members in sets], dtype=np.int64)
                found = {int(names[i]): sets[i].tobytes() for i in np.flatnonzero(shared.value.admits(names))}
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], ["node", "members"])

    return docs.select("text").mapInArrow(run, "node long, members binary").groupBy("node").agg(F.first("members").alias("members"))


def _joining_links(group: pa.Table, percent: int) -> pa.Table:
    """Verified links that connect the nodes of one group, without circles."""
    names = group.column("node").to_numpy()
    order = np.argsort(names)
    names = names[order]
    sets = [np.frombuffer(b, np.uint64) for b in group.column("members").take(pa.array(order)).to_pylist()]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes[:-1]])
    shingles, places = np.unique(np.concatenate(sets), return_inverse=True)
    block = group.column("block").to_numpy()[order]
    across = block.min() != block.max()
    shared = []  # per further order: pivot -> which nodes have it, and the pivots of each node
    for k in range(1, ORDERS):
        pivots = group.column(f"pivots{k}").take(pa.array(order)).to_pylist()
        having = {}
        for i, mine in enumerate(pivots):
            for p in mine:
                having.setdefault(p, []).append(i)
        shared.append((having, pivots))
    part, links = np.arange(len(names)), []
    marked = np.zeros(len(shingles), dtype=bool)
    for i in range(len(names)):
        open_ = part != part[i]
        if across:
            open_ &= block != block[i]
        open_ &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        for having, pivots in shared:
            if not open_.any():
                break
            together = np.zeros(len(names), dtype=bool)
            for p in pivots[i]:
                together[having[p]] = True
            open_ &= together
        rest = np.flatnonzero(open_)
        if not len(rest):
            continue
        mine = places[starts[i] : starts[i] + sizes[i]]
        marked[mine] = True
        if len(rest) * 4 > len(names):
            common = np.add.reduceat(marked[places], starts, dtype=np.int64)[rest]
        else:
            common = np.array([np.count_nonzero(marked[places[starts[j] : starts[j] + sizes[j]]]) for j in rest])
        marked[mine] = False
        for j in rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]:
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                links.append((names[i], names[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def find_links(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """Documents with their nodes (doc_id, n, node), and links (a, b) that connect similar nodes."""
    docs = docs.select("doc_id", "text")
    table = _prefixes(docs, words, percent, frequent_shingles(docs, words))
    sets = table.where(F.size("prefix0") > 0)
    nodes, meetings = sets, []
    for k in range(ORDERS):
        meetings.append(stored(_meetings(nodes, f"prefix{k}", percent).withColumnRenamed("pivots", f"pivots{k}"), "meetings"))
        if k + 1 < ORDERS:
            nodes = _remaining(sets, stored(meetings[-1].select("node"), "remaining"))
    candidates = meetings[0]
    for further in meetings[1:]:
        candidates = candidates.join(further.drop("n"), "node")
    candidates = stored(candidates, "candidates")
    groups = candidates.withColumn("pivot", F.explode("pivots0")).drop("pivots0")
    weights = groups.groupBy("pivot").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"), F.count("*").alias("nodes")).where("nodes > 1")
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = groups.join(weights, "pivot").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("n", "parts", "nodes", "other")
    grouped = dealt.join(_members(docs, words, candidates), "node").groupBy("pivot", "low", "high")
    return table.select("doc_id", "n", "node"), grouped.applyInArrow(lambda g: _joining_links(g, percent), "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, root.

    Every round hangs the neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones, until nothing moves.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        moved = smaller.checkpoint()
        if moved.exceptAll(links).isEmpty() and links.exceptAll(moved).isEmpty():
            return moved.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = moved


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents whose shingle sets are linked by similarity.

    Shingles are ``words`` consecutive words (ASCII white space between, A-Z as
    a-z); a shorter text is one shingle.  Documents link when their sets'
    Jaccard similarity is at least ``percent`` %.  Returns per row doc_id,
    n_shingles and component_id, the smallest doc_id reachable.  Texts without
    words link with nothing.
    """

    def groups() -> DataFrame:
        table, links = find_links(docs, words, percent)
        nodes = table.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("smallest"))
        rooted = stored(nodes.join(connected(links), "node", "left").withColumn("root", F.coalesce("root", "node")), "roots")
        smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
        known = stored(rooted.join(smallest, "root").select("node", "component_id"), "components")
        return table.join(known, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))

    return stored_alone(groups, "groups")
