"""Token counts under a unigram model, with shared prefixes computed once.

A pre-token's best split into vocabulary pieces follows from a forward pass
over its bytes: the best score up to a byte is the best over all pieces ending
there.  That score depends only on the bytes before, so pre-tokens live in a
trie whose nodes hold it; a new pre-token adds work only below the prefix that
it shares with earlier ones.  The node where it ends holds its token count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm.byte_bpe import read_ranks
from storelens.llm.text_arrays import WHITE_SPACE, WordHasher, blocks, segment_sums, text_buffer

#: Trie nodes one worker keeps before it starts a new trie.
TRIE_NODES = 1_000_000

#: Longer pre-tokens (bytes) stay out of the trie; only their last few scores are kept.
LONG_WORD = 1_000


def unigram_scores(rank_file: str | None = None) -> dict[bytes, float]:
    """Log-probabilities of the vocabulary: by Zipf's law from the rank of each piece."""
    ranks = read_ranks(rank_file)
    total = log(sum(1 / (rank + 2.7) for rank in ranks.values()))
    return {piece: -log(rank + 2.7) - total for piece, rank in ranks.items()}


class PrefixTrie:
    """Pre-tokens with forward scores and token counts at every node."""

    def __init__(self, scores: dict[bytes, float]):
        self.pieces = scores
        self.longest = max(map(len, scores))
        self.clear()

    def clear(self) -> None:
        self.children: dict[int, int] = {}  # node << 8 | byte -> node
        self.best, self.tokens = [0.0], [0]

    def count(self, word: bytes) -> int:
        """Tokens in the best split of ``word``; among equal scores the one with the longest last piece."""
        if len(word) > LONG_WORD:
            return self.count_long(word)
        children, best, tokens, pieces, longest = self.children, self.best, self.tokens, self.pieces, self.longest
        node, path = 0, [0]
        for end, byte in enumerate(word, 1):
            known = children.get(node << 8 | byte)
            if known is None:
                top, fewest = None, 0
                for start in range(max(0, end - longest), end):
                    score = pieces.get(word[start:end])
                    if score is not None:
                        before = path[start]
                        if top is None or best[before] + score > top:
                            top, fewest = best[before] + score, tokens[before] + 1
                known = children[node << 8 | byte] = len(best)
                best.append(top)
                tokens.append(fewest)
            node = known
            path.append(node)
        return tokens[node]

    def count_long(self, word: bytes) -> int:
        """As ``count``, in memory that doesn't grow with the word."""
        pieces, longest = self.pieces, self.longest
        recent = deque([(0.0, 0)], maxlen=longest)  # best score and tokens up to each of the last bytes
        for end in range(1, len(word) + 1):
            top, fewest = None, 0
            for start, (score, tokens) in enumerate(recent, end - len(recent)):
                last = pieces.get(word[start:end])
                if last is not None and (top is None or score + last > top):
                    top, fewest = score + last, tokens + 1
            recent.append((top, fewest))
        return recent[-1][1]


def count_tokens(docs: DataFrame, key: str = "doc_id", text: str = "text", rank_file: str | None = None) -> DataFrame:
    """Tokens of every whole text: ``key``, n_pretokens and n_tokens.

    Pre-tokens are runs of characters other than ASCII white space, each with
    one leading blank.  Null, empty and blank texts have none.  Repeated rows stay.
    """
    fields = [docs.select(F.col(key)).schema[0], T.StructField("n_pretokens", T.LongType()), T.StructField("n_tokens", T.LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, hasher = PrefixTrie(unigram_scores(rank_file)), WordHasher(WHITE_SPACE)
        for batch in batches:
            for part in blocks(batch, "text"):
                if len(trie.best) > TRIE_NODES:
                    trie.clear()
                data, offsets = text_buffer(part.column(1))
                _, starts, ends, bounds = hasher.words(data, offsets)
                raw = data.tobytes()
                words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                counts = {word: trie.count(b" " + word) for word in set(words)}
                tokens = np.fromiter(map(counts.__getitem__, words), np.int64, len(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds)), pa.array(segment_sums(tokens, bounds))], [key, "n_pretokens", "n_tokens"]
                )

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(run, T.StructType(fields))
