"""One linear model per key, fitted from sums that merge across tasks instead of from gathered rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keeps inputs that never vary within a key, or always vary together, from getting large weights.
RIDGE = 1e-6


def fit_linear_by_key(samples: DataFrame, key: str, inputs: Sequence[str], label: str, ridge: float = RIDGE) -> DataFrame:
    """Least squares of ``label`` on ``inputs`` for each key: ``weights`` (one per input), ``intercept`` and ``n``.

    Each task adds up products of its own rows, so a key with very many rows
    costs no more than one row per task in the shuffle.  A key with a single
    row gets its label as a constant.  No value may be null.
    """
    k = len(inputs)
    columns = [F.col(c).cast("double") for c in (*inputs, label)]
    products = [F.sum(columns[i] * columns[j]) for i in range(k) for j in range(i, k + 1)]
    sums = samples.groupBy(key).agg(F.count("*").alias("n"), F.array(*[F.sum(c) for c in columns]).alias("sums"),
                                    F.array(*products).alias("products"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, intercepts = [], []
            for n, total, product in zip(*(batch.column(c).to_pylist() for c in ("n", "sums", "products"))):
                mean, spread = np.array(total) / n, np.zeros((k, k + 1))
                spread[np.triu_indices(k, 0, k + 1)] = np.array(product) / n
                spread[:, :k] += np.triu(spread[:, :k], 1).T
                spread -= np.outer(mean[:k], mean)
                w = np.linalg.solve(spread[:, :k] + ridge * np.eye(k), spread[:, k])
                weights.append(w.tolist())
                intercepts.append(float(mean[k] - w @ mean[:k]))
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("n"), pa.array(weights, pa.list_(pa.float64())),
                                              pa.array(intercepts, pa.float64())], [key, "n", "weights", "intercept"])

    kind = samples.schema[key].dataType.simpleString()
    return sums.mapInArrow(solve, f"`{key}` {kind}, n bigint, weights array<double>, intercept double")
