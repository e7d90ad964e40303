"""Bounded labelled samples, and linear models fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: Column, parts: int) -> Column:
    """Crc32 of the key's text modulo ``parts``: a fold that every system can compute."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def sample_classes(rows: DataFrame, label: str, key: str, per_class: int, seed: int = 11) -> DataFrame:
    """About ``per_class`` rows of each label value, chosen by a hash of ``key``.

    Counting comes first, so that the choice is a filter over the rows: nothing
    is sorted or gathered, and reruns choose the same rows.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == row[0], F.lit(per_class / row["count"])).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) < share * 1_000_000)


def fit(rows: np.ndarray, loss: str, penalty: float, steps: int = 300) -> np.ndarray:
    """Weights that make ``rows @ weights`` positive, by accelerated gradient descent.

    A classifier passes each feature row times its label, +1 or -1; a ranking
    passes the differences of better and worse rows.  ``loss`` is ``logistic``
    or ``squared_hinge`` (a linear support vector machine).
    """
    n, size = rows.shape
    weights = ahead = np.zeros(size, rows.dtype)
    direction = np.ones(size, rows.dtype)
    for _ in range(20):  # the largest curvature sets the step
        direction = rows.T @ (rows @ (direction / np.linalg.norm(direction))) / n
    step = 1 / (float(np.linalg.norm(direction)) * (0.25 if loss == "logistic" else 2.0) + penalty + 1e-12)
    for k in range(steps):
        margin = rows @ ahead
        slope = -1 / (1 + np.exp(np.clip(margin, -50, 50))) if loss == "logistic" else -2 * np.maximum(0, 1 - margin)
        new = ahead - step * (rows.T @ slope / n + penalty * ahead)
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
