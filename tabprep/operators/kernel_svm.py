"""Support vector machines with an RBF kernel, approximated by random Fourier features.

The features x of a row are mapped to sqrt(2 / D) * cos(W x + b). These D numbers per row are many times
the size of the row itself, so they are never stored: every pass over the training rows makes them anew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are mapped at a time.
BLOCK_ROWS = 2048
#: Multiples of a direction that one pass tries.
STEPS = 2.0 ** np.arange(2, -10, -1)
#: Earlier steps from which the curvature is estimated.
MEMORY = 30


@dataclass
class FourierMap:
    """The random map of one seed, drawn once on the driver."""

    weights: np.ndarray
    shifts: np.ndarray

    @classmethod
    def draw(cls, columns: int, dims: int, gamma: float, seed: int) -> FourierMap:
        """W ~ N(0, 2 gamma) and b ~ U(0, 2 pi), for the kernel exp(-gamma ||x - y||^2)."""
        rng = np.random.default_rng(seed)
        weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(columns, dims))
        return cls(weights, rng.uniform(0.0, 2.0 * math.pi, size=dims))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """The mapped rows, in the precision of ``x``."""
        mapped = self.waves(x)
        mapped *= x.dtype.type(self.height)
        return mapped

    @property
    def height(self) -> float:
        return math.sqrt(2.0 / len(self.shifts))

    def waves(self, x: np.ndarray) -> np.ndarray:
        """cos(W x + b), without its factor."""
        mapped = x @ self.weights.astype(x.dtype)
        mapped += self.shifts.astype(x.dtype)
        return np.cos(mapped, out=mapped)


@dataclass
class KernelSvm:
    """A fitted machine; ``losses`` are the values of its objective after each pass."""

    columns: list[str]
    mapping: FourierMap
    coefficients: np.ndarray
    intercept: float
    losses: list[float]

    def scored(self, df: DataFrame, label: str = "label") -> DataFrame:
        """``label``, the signed margin ``score`` and ``prediction`` of every row."""
        columns, mapping, coefficients, intercept = list(self.columns), self.mapping, self.coefficients, self.intercept

        def score(batches):
            import pandas as pd

            for pdf in batches:
                x = pdf[columns].to_numpy(dtype="float64")
                parts = [mapping(x[k : k + BLOCK_ROWS]) @ coefficients for k in range(0, len(x), BLOCK_ROWS)]
                margin = np.concatenate([*parts, np.empty(0)]) + intercept
                yield pd.DataFrame({"label": pdf["label"], "score": margin, "prediction": (margin > 0).astype("float64")})

        given = df.select(F.col(label).cast("double").alias("label"), *columns)
        return given.mapInPandas(score, "label double, score double, prediction double").withColumnRenamed("label", label)


def _blocks(train: DataFrame, columns: list[str], label: str) -> DataFrame:
    """The training rows in blocks: features as 4-byte numbers, labels as -1 and 1."""

    def pack(batches):
        import pandas as pd

        for pdf in batches:
            x, y = pdf[columns].to_numpy(dtype="<f4"), np.where(pdf["label"] > 0, 1, -1).astype("<f4")
            cuts = range(0, len(x), BLOCK_ROWS)
            yield pd.DataFrame({"x": [x[k : k + BLOCK_ROWS].tobytes() for k in cuts], "y": [y[k : k + BLOCK_ROWS].tobytes() for k in cuts]})

    return train.select(F.col(label).alias("label"), *columns).mapInPandas(pack, "x binary, y binary")


def fit_kernel_svm(
    train: DataFrame, columns: Sequence[str], mapping: FourierMap, penalty: float, rows: int, label: str = "label",
    passes: int = 100, tolerance: float = 5e-5,
) -> KernelSvm:
    """Minimize the mean hinge loss plus ``penalty / 2 * |w|^2`` over the mapped rows by L-BFGS.

    Margins are linear in the weights. So one pass gives the loss and its slope at several steps along a
    direction, and the best of them is taken. It ends after ``passes``, or when ten passes gain less than
    ``tolerance`` of the loss.
    """
    columns = list(columns)
    blocks = _blocks(train, columns, label).persist()
    dims, height = len(mapping.shifts), mapping.height

    def at(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Objective and gradient at each row of ``points`` (weights, then the intercept)."""

        def sums(parts):
            total, weights, intercepts = np.zeros((len(points), dims + 2)), (height * points[:, :-1]).astype("f4"), points[:, -1].astype("f4")
            for block in parts:
                y = np.frombuffer(block.y, dtype="<f4")
                z = mapping.waves(np.frombuffer(block.x, dtype="<f4").reshape(len(y), -1))
                gap = 1 - y[:, None] * (z @ weights.T + intercepts)
                pull = np.where(gap > 0, -y[:, None], np.float32(0))
                total[:, :dims] += pull.T @ z
                total[:, dims] += pull.sum(axis=0, dtype="f8")
                total[:, dims + 1] += np.maximum(gap, 0).sum(axis=0, dtype="f8")
            total[:, :dims] *= height
            yield total

        total = blocks.rdd.mapPartitions(sums).treeReduce(np.add) / rows
        weights = np.hstack([points[:, :-1], np.zeros((len(points), 1))])
        return total[:, -1] + penalty / 2 * (weights**2).sum(axis=1), total[:, :-1] + penalty * weights

    try:
        point = np.zeros(dims + 1)
        values, slopes = at(point[None])
        losses, slope, past = [float(values[0])], slopes[0], []
        while len(losses) < passes and np.any(slope):
            direction = _direction(slope, past)
            points = point + STEPS[:, None] * direction
            values, slopes = at(points)
            best = int(np.argmin(values))
            if values[best] >= losses[-1]:
                if not past:
                    break
                past = []
                losses.append(losses[-1])
                continue
            moved, turned = points[best] - point, slopes[best] - slope
            if moved @ turned > 1e-12 * (moved @ moved):
                past = [*past, (moved, turned)][-MEMORY:]
            point, slope = points[best], slopes[best]
            losses.append(float(values[best]))
            if len(losses) > 10 and losses[-11] - losses[-1] <= tolerance * losses[-1]:
                break
    finally:
        blocks.unpersist()
    return KernelSvm(columns, mapping, point[:-1], float(point[-1]), losses)


def _direction(slope: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill direction from the slope and the last moves with their changes of slope."""
    rest, shares = -slope, []
    for moved, turned in reversed(past):
        share = (moved @ rest) / (moved @ turned)
        shares.append(share)
        rest = rest - share * turned
    if not past:
        return rest / np.linalg.norm(rest)
    moved, turned = past[-1]
    rest = rest * ((moved @ turned) / (turned @ turned))
    for (moved, turned), share in zip(past, reversed(shares)):
        rest = rest + (share - (turned @ rest) / (moved @ turned)) * moved
    return rest
