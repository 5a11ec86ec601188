"""Quality classification by nearest neighbours among latent-semantic vectors.

A text is described by hashed word counts and by counts of neighbouring
character kinds.  A truncated singular value decomposition of a bounded sample
of labelled texts gives the latent space.  The labelled vectors are broadcast;
every document's cosine with each of them is computed exactly, block by block,
and its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.sampling import fold, labelled_sample
from storelens.llm.text_arrays import BLOCK_BYTES, WordHasher, blocks, text_buffer

#: Labelled documents learned from, at most, for each label.
SAMPLE_ROWS = 1000

WORD_FEATURES = 4096
KINDS = 64
DIMENSIONS = 64
#: Texts described at once: each takes some 200 KB, however short it is.
BLOCK_ROWS = 500
NEIGHBOURS = 15

#: Lowest score of a document predicted to be good.
GOOD_SCORE = 0.3


def _character_kinds() -> np.ndarray:
    """Small letters, capitals, digits and non-ASCII bytes are one kind each; other characters stay apart."""
    kinds = np.zeros(256, dtype=np.int64)
    others = [c for c in range(128) if not chr(c).isalnum()]
    kinds[others] = 4 + np.arange(len(others)) % (KINDS - 4)
    for kind, (low, high) in enumerate(((97, 122), (65, 90), (48, 57), (128, 255))):
        kinds[low : high + 1] = kind
    return kinds


class Features:
    """Counts of hashed words and of pairs of character kinds, per text."""

    def __init__(self):
        self.hasher, self.kinds = WordHasher(), _character_kinds()

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        n = len(offsets) - 1
        hashes, _, _, bounds = self.hasher.words(data, offsets)
        cells = np.repeat(np.arange(n), np.diff(bounds)) * WORD_FEATURES + (hashes % np.uint64(WORD_FEATURES)).astype(np.int64)
        words = np.bincount(cells, minlength=n * WORD_FEATURES).reshape(n, -1)
        pairs = np.zeros(n * KINDS * KINDS, dtype=np.int64)
        for a in range(0, len(data), BLOCK_BYTES):
            piece = self.kinds[data[a : a + BLOCK_BYTES + 1]]
            rows = np.searchsorted(offsets, np.arange(a, a + len(piece)), "right") - 1
            same = rows[1:] == rows[:-1]
            cells = (rows[:-1] * KINDS + piece[:-1]) * KINDS + piece[1:]
            low, cells = int(rows[0]) * KINDS * KINDS, cells[same]
            found = np.bincount(cells - low) if len(cells) else np.zeros(0, np.int64)
            pairs[low : low + len(found)] += found
        return np.hstack([words, pairs.reshape(n, -1)]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class NeighbourVotes:
    """Latent space, labelled vectors in it and their labels."""

    weights: np.ndarray  # of features
    axes: np.ndarray  # features x dimensions
    vectors: np.ndarray  # labelled vectors of length 1
    labels: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[int]) -> NeighbourVotes:
        features = Features()
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        counts = [features.counts(*text_buffer(part.column(0))) for part in blocks(batch, "text", most_rows=BLOCK_ROWS)]
        counts = np.concatenate([*counts, np.zeros((0, WORD_FEATURES + KINDS * KINDS), np.float32)])
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + np.float32(0.1)
        model = cls(weights, np.eye(counts.shape[1], 1, dtype=np.float32), np.zeros((0, 1), np.float32), np.array(labels, dtype=np.float32))
        if not len(counts):
            return model
        rows = model.weighted(counts)
        basis = np.random.default_rng(0).standard_normal((rows.shape[1], DIMENSIONS + 16)).astype(np.float32)
        for _ in range(4):  # subspace iteration
            basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
        _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
        model.axes = np.ascontiguousarray((basis @ turned.T)[:, :DIMENSIONS])
        model.vectors = _unit(rows @ model.axes)
        return model

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        rows = np.log1p(counts) * self.weights
        return np.hstack([_unit(rows[:, :WORD_FEATURES]), 2 * _unit(rows[:, WORD_FEATURES:])])

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 in the similarity-weighted votes of the nearest neighbours."""
        cosines = _unit(self.weighted(counts) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, cosines.shape[1])
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, near, 1), 0) ** 4 + 1e-9
        return (votes * self.labels[near]).sum(1) / votes.sum(1)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> NeighbourVotes:
    """Learn from at most ``rows`` documents with label 0 and as many with label 1."""
    sample = list(labelled_sample(docs, labels, label, rows).orderBy("key").toLocalIterator())
    return NeighbourVotes.fit([r.text for r in sample], [r.label for r in sample])


def quality_score(spark: SparkSession, model: NeighbourVotes, text: str = "text") -> Column:
    """A column with the score of the whole text, 0 to 1; higher: label 1 is likelier.

    Null and empty texts have no neighbours nearer than others and get the
    votes of the first ones; without any labelled text every score is 0.5.
    """
    if not len(model.vectors):
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features = Features()
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], ["text"])
            parts = [shared.value.scores(features.counts(*text_buffer(part.column(0)))) for part in blocks(batch, "text", most_rows=BLOCK_ROWS)]
            yield pa.array(np.concatenate([*parts, np.zeros(0)]).astype(np.float64))

    return scored(F.col(text))


def predict_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learned from the four folds not held out.

    Returns doc_id, held_out, score and predicted (1 from ``GOOD_SCORE`` on).
    """
    model = fit(docs, labels.where(fold("doc_id", 5) != 0))
    score = quality_score(docs.sparkSession, model)
    return docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int")
    )
