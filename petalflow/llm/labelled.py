"""Labelled documents to learn from: fixed training folds and samples of bounded size."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int, longest: int) -> tuple[list, list, list]:
    """(texts, labels, weights) of up to `per_class` documents of each label, 0 and 1.

    `labels` has (doc_id, label). The documents with the lowest hashed ids are
    taken, so reruns agree; texts over `longest` characters teach nothing. The
    weights restore the shares that the labels have among all labelled rows.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    counts = {int(r["label"]): r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = reduce(DataFrame.unionByName, [
        labels.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)])
    # At most 2 * per_class rows, so this side can be sent to every task.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .filter(F.length("text").between(1, longest)).select("doc_id", "text", "label").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    got = {k: sum(r["label"] == k for r in rows) for k in (0, 1)}
    return ([r["text"] for r in rows], [int(r["label"]) for r in rows],
            [counts[int(r["label"])] / got[int(r["label"])] for r in rows])


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights (the constant last) of a logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = weight / weight.sum()
    beta = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - penalty @ beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def logistic(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30)))
