"""Least squares over numbers and labels, from sums that tasks add up."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.labels import explode_labels

#: The sums take the square of this number of doubles on Spark's driver, 128 MB; more labels are an error.
MOST_LABELS = 4000
#: Directions in which the factors vary less than this share of their greatest variation count as collinear.
TOLERANCE = 1e-10


def label_pairs(items: DataFrame) -> DataFrame:
    """Items per ordered pair of labels that they carry, each label with itself included."""
    return explode_labels(items.withColumn("other", F.explode("labels")), "other").groupBy("label", "other").agg(F.count(F.lit(1)).alias("n"))


class Products:
    """Centred sums of products of all columns: numbers first, then one 0/1 column per label."""

    def __init__(self, items: DataFrame, numbers: list[str]):
        """``items`` holds ``numbers`` without NULLs and ``labels``; it is read several times."""
        limits = items.agg(F.count(F.lit(1)), *[f(c) for c in numbers for f in (F.avg, F.min, F.max)]).first()
        self.n_items, self.numbers = limits[0], numbers
        if not self.n_items:
            self.labels, self.sums = [], np.zeros((len(numbers), len(numbers)))
            return
        centred = items.select("labels", *[(F.col(c) - F.lit(limits[1 + 3 * i])).alias(c) for i, c in enumerate(numbers)])
        names = explode_labels(items).distinct().limit(MOST_LABELS + 1).toArrow().column("label").to_pylist()
        if len(names) > MOST_LABELS:
            raise ValueError(f"more than {MOST_LABELS} labels")
        self.labels, k = sorted(names), len(numbers)
        at = {label: k + i for i, label in enumerate(self.labels)}
        self.sums = np.zeros((k + len(at), k + len(at)))
        pairs = [(a, b) for a in range(k) for b in range(a, k)]
        row = centred.agg(*[F.sum(F.col(numbers[a]) * F.col(numbers[b])) for a, b in pairs]).first()
        for (a, b), value in zip(pairs, row, strict=True):
            self.sums[a, b] = self.sums[b, a] = value
        for label, *values in explode_labels(centred, *numbers).groupBy("label").agg(*[F.sum(c) for c in numbers]).collect():
            self.sums[at[label], :k] = self.sums[:k, at[label]] = values
        counts = np.zeros((len(at), len(at)))
        for label, other, n in label_pairs(items).collect():
            counts[at[label] - k, at[other] - k] = n
        carried = counts.diagonal()
        self.sums[k:, k:] = (self.n_items * counts - np.outer(carried, carried)) / self.n_items
        for i in range(k):
            if limits[2 + 3 * i] == limits[3 + 3 * i]:  # rounding would leave a trace of variation
                self.sums[i] = self.sums[:, i] = 0

    def columns(self, factor: str) -> list[int]:
        """Where a factor stands: a number's own column, or those of all ``labels``."""
        return list(range(len(self.numbers), len(self.sums))) if factor == "labels" else [self.numbers.index(factor)]

    def explained(self, target: str, factors: Iterable[str]) -> float | None:
        """Share of the target's variance that the linear model on ``factors`` explains, with an intercept.

        None if the target does not vary.  Collinear columns do not matter.
        """
        y = self.numbers.index(target)
        used = [c for f in factors for c in self.columns(f) if self.sums[c, c] > 0]
        if not self.sums[y, y] > 0:
            return None
        if not used:
            return 0.0
        scale = np.sqrt(self.sums[used, used])
        with_target = self.sums[used, y] / scale
        weights, directions = np.linalg.eigh(self.sums[np.ix_(used, used)] / np.outer(scale, scale))
        real = weights > TOLERANCE * weights[-1]
        share = ((directions[:, real].T @ with_target) ** 2 / weights[real]).sum() / self.sums[y, y]
        return float(min(max(share, 0.0), 1.0))
