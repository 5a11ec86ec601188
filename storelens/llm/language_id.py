"""Language identification by prediction by partial matching (PPM).

Every language gets a variable-order tree of byte contexts, counted on a
bounded sample of labelled texts.  A byte costs -log2 of its probability after
the longest context the language knows; a byte not seen there pays the escape
probability and is looked up in the next shorter context, bytes already ruled
out excluded.  The statistics are frozen after fitting, so the cost of every
(context, byte) pair is worked out once, and a text's exact code length is a
sum of table look-ups.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.sampling import fold, labelled_sample
from storelens.llm.text_arrays import BLOCK_BYTES, segment_sums, text_buffer

#: Languages are learned from at most so many labelled documents each.
SAMPLE_ROWS = 400

#: Bytes of context.
ORDER = 4

#: Cells (context x byte x language) of the cost table; rarer contexts are left out.
TABLE_CELLS = 8_000_000

UNDETERMINED = "und"


def _shifted(symbols: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """The symbol ``k`` places back in the same text, 0 before its start."""
    out = np.zeros_like(symbols)
    out[k:] = symbols[:-k]
    for j in range(k):
        at = first + j
        out[at[at < len(out)]] = 0
    return out


@dataclass
class ContextTrees:
    """Context trees of all languages, merged into one with a cost per language."""

    languages: list[str]
    symbol_of: np.ndarray  # byte -> symbol; 0: never seen
    child: np.ndarray  # context, older symbol -> longer context; row 0: none, row 1: empty context
    costs: np.ndarray  # (context, symbol), language -> bits
    order: int  # bytes of the longest contexts

    @classmethod
    def fit(cls, texts: dict[str, list[str]], order: int = ORDER, cells: int = TABLE_CELLS) -> ContextTrees:
        languages = sorted(texts)
        raw = [[t.encode() for t in texts[x] if t] for x in languages]
        seen = np.zeros(256, dtype=bool)
        for group in raw:
            for t in group:
                seen[np.frombuffer(t, np.uint8)] = True
        seen[97:123] |= seen[65:91]
        seen[65:91] = False
        symbol_of = np.where(seen, np.cumsum(seen), 0).astype(np.uint8)
        symbol_of[65:91] = symbol_of[97:123]
        size = int(seen.sum()) + 1
        counts = []  # per order and language: keys of context and symbol, with counts
        for group in raw:
            s = symbol_of[np.frombuffer(b"".join(group), np.uint8)]
            first = np.cumsum([0, *map(len, group)])[:-1]
            context, mine = np.zeros(len(s), np.int64), []
            whole = np.ones(len(s), dtype=bool)
            for d in range(order + 1):
                if d and len(s):
                    older = _shifted(s, first, d) if d < len(s) else np.zeros_like(s)
                    context += older.astype(np.int64) * size ** (d - 1)
                    whole &= older > 0
                mine.append(np.unique(context[whole] * size + s[whole], return_counts=True))
            counts.append(mine)
        room = max(1, cells // (size * max(len(languages), 1)) - 2)
        found = []
        for d in range(1, order + 1):
            keys = np.concatenate([m[d][0] // size for m in counts] or [np.zeros(0, np.int64)])
            each = np.concatenate([m[d][1] for m in counts] or [np.zeros(0, np.int64)])
            contexts, where = np.unique(keys, return_inverse=True)
            found += zip((-np.bincount(where, each, len(contexts))).tolist(), [d] * len(contexts), contexts.tolist(), strict=True)
        kept = sorted(found)[:room]  # a context is at least as frequent as any longer one
        child = np.zeros((len(kept) + 2, size), dtype=np.int32)
        levels = [{0: 1}, *({} for _ in range(order))]
        probability = np.full((len(kept) + 2, size, len(languages)), 1 / 256)
        parents = np.ones(len(kept) + 2, dtype=np.int64)
        for node, (_, d, context) in enumerate(sorted(kept, key=lambda x: x[1]), 2):
            parent = levels[d - 1].get(context % size ** (d - 1))
            if parent is None:
                continue
            levels[d][context] = node
            parents[node] = parent
            child[parent, context // size ** (d - 1)] = node
        for d, level in enumerate(levels):
            if not level:
                continue
            contexts = np.array(sorted(level), dtype=np.int64)
            nodes = np.array([level[c] for c in contexts.tolist()])
            shorter = probability[parents[nodes]]
            for k, mine in enumerate(counts):
                keys, n = mine[d]
                at = np.minimum(np.searchsorted(contexts, keys // size), len(contexts) - 1)
                ours = contexts[at] == keys // size
                table = np.zeros((len(nodes), size))
                table[at[ours], keys[ours] % size] = n[ours]
                total, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
                left = 1 - (shorter[:, :, k] * (table > 0)).sum(1, keepdims=True)
                escaped = kinds * shorter[:, :, k] / np.maximum(left, 1e-9)
                probability[nodes, :, k] = np.where(total > 0, np.where(table > 0, table, escaped) / np.maximum(total + kinds, 1), shorter[:, :, k])
        return cls(languages, symbol_of, child, -np.log2(probability).astype(np.float32).reshape(probability.shape[0] * size, len(languages)), order)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of every text under every language."""
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        size = self.child.shape[1]
        child = self.child.ravel()
        depth = self.order
        for a in range(0, len(data), BLOCK_BYTES):
            b = min(a + BLOCK_BYTES, len(data))
            low = max(a - depth, 0)
            symbols = self.symbol_of[data[low:b]]
            first = offsets[(offsets >= low) & (offsets < b)] - low
            node = exact = np.ones(b - low, dtype=np.int32)
            for d in range(1, min(depth, b - low - 1) + 1):
                exact = child[exact * size + _shifted(symbols, first, d)]
                node = np.where(exact > 0, exact, node)
            bits = self.costs[node * size + symbols][a - low :]
            out += segment_sums(bits, np.clip(offsets, a, b) - a)
        return out


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", rows: int = SAMPLE_ROWS) -> ContextTrees:
    """Learn from at most ``rows`` labelled documents of each language."""
    texts: dict[str, list[str]] = {}
    for row in labelled_sample(docs, docs, language, rows, key, text).orderBy("label", "key").toLocalIterator():
        texts.setdefault(row.label, []).append(row.text)
    return ContextTrees.fit(texts)


def identify(spark: SparkSession, model: ContextTrees, text: str = "text") -> Column:
    """A column ``struct<lang_pred, score>`` for the whole text.

    ``score`` is the probability of the chosen language given equal priors.
    Null texts, texts without a letter and all texts under a model that has
    learned no language are ``und`` with score 0.  Ties go to the language
    that comes first in the alphabet.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def judged(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = shared.value
        for column in columns:
            data, offsets = text_buffer(column)
            bits = trees.code_lengths(data, offsets)
            best = bits.min(1, keepdims=True)
            names = pa.array(trees.languages).take(pa.array(bits.argmin(1)))
            yield pa.StructArray.from_arrays([names, pa.array(1 / np.exp2(best - bits).sum(1))], ["lang_pred", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    return F.when(F.col(text).rlike(r"\p{L}"), judged(F.col(text))).otherwise(nothing)


def predict_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from the two folds not held out.

    Returns doc_id, held_out, lang_pred and score.
    """
    held_out = fold("doc_id", 3) == 1
    model = fit(docs.where(~held_out))
    guess = identify(docs.sparkSession, model)
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select("doc_id", "held_out", "guess.lang_pred", "guess.score")
