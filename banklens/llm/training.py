"""What the text classifiers share: held-out rows, bounded training samples and a
logistic fit for a handful of features."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banklens.sources.storage import materialize


def held_out() -> Column:
    """Whether a row is reserved for evaluation: about a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled documents of each class, none of them held out.

    Returns ``text``, ``label`` (0 or 1), ``weight`` (how many labelled rows of its class
    a sampled one stands for) and ``draw``, an even random number from 0 to 99. The ids
    of the sample are few by construction, so they are broadcast to the documents.
    """
    known = labels.where(~held_out() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id")).limit(per_class)
        .withColumn("weight", F.lit(max(1.0, counts.get(value, 0) / per_class)))
        for value in (0, 1)
    ]
    ids = reduce(DataFrame.unionByName, chosen)
    draw = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(100)).alias("draw")
    return materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(ids), "doc_id").select("text", "label", "weight", draw),
        "training",
    )


class Logistic:
    """Logistic regression with a ridge penalty on standardized features, fitted to its optimum.

    ``targets`` may be probabilities. Without any row it answers 0.5.
    """

    def __init__(self, features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float = 0.01):
        self.centre = features.mean(0) if len(features) else np.zeros(features.shape[1])
        self.scale = (features.std(0) if len(features) else self.centre) + 1e-9
        x = self._design(features)
        self.coefficients = np.zeros(x.shape[1])
        penalty = ridge * np.eye(x.shape[1])

        def loss(c: np.ndarray) -> float:
            z = x @ c
            return float(weights @ (np.logaddexp(0, z) - targets * z) + c @ penalty @ c / 2)

        now, step = loss(self.coefficients), np.inf
        while step > 1e-9:  # the loss is strictly convex, so damped Newton steps end at its minimum
            p = self._sigmoid(x @ self.coefficients)
            gradient = x.T @ (weights * (p - targets)) + penalty @ self.coefficients
            move = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + penalty, gradient)
            while (after := loss(self.coefficients - move)) > now and np.abs(move).max() > 1e-12:
                move /= 2
            step, now = now - after, after
            if step > 0:
                self.coefficients = self.coefficients - move

    @staticmethod
    def _sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), (features - self.centre) / self.scale])

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return self._sigmoid(self._design(features) @ self.coefficients)
