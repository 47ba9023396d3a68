"""The Adam solver for feed-forward networks, run by all tasks side by side.

Every task takes its share of the rows through Adam in small batches, all
from the same weights, and the mean of what they arrive at starts the next
round.  A round is thus one Spark job with thousands of steps, where descent
on all rows needs a job for each step.  Weights are laid out as MLlib's
network models hold them: per layer the matrix, inputs first, then the biases.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The steps travel to the executors with each job, so the package needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_ROWS = 10_000
BATCH_ROWS = 200
PASSES = 10  # over a task's rows in one round
RATE, DECAY, SQUARES_DECAY = 0.005, 0.9, 0.999


def start_weights(layers: list[int], seed: int) -> np.ndarray:
    """Seeded random matrices, scaled by the sizes of the layers that they join, and zero biases."""
    random, parts = np.random.default_rng(seed), []
    for n_in, n_out in pairwise(layers):
        parts += [random.uniform(-1, 1, n_in * n_out) * np.sqrt(6 / (n_in + n_out)), np.zeros(n_out)]
    return np.concatenate(parts)


def task_rows(vectors: DataFrame, features: str, label: str, n_rows: int, seed: int) -> DataFrame:
    """The rows as ``x, y``, dealt to tasks and ordered by a seeded hash, so that reruns take the same steps."""
    rows = vectors.select(vector_to_array(features).alias("x"), F.col(label).alias("y"))
    return (rows.withColumn("place", F.xxhash64("x", "y", F.lit(seed)))
            .repartition(-(-n_rows // TASK_ROWS), "place").sortWithinPartitions("place").select("x", "y"))


def gradient(weights: np.ndarray, layers: list[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope of the mean log loss of a network with sigmoid hidden layers and a softmax output."""
    matrices, values, at = [], [x], 0
    for n_in, n_out in pairwise(layers):
        end = at + n_in * n_out
        matrices.append(weights[at:end].reshape(n_in, n_out))
        z = values[-1] @ matrices[-1] + weights[end:end + n_out]
        values.append(1 / (1 + np.exp(-np.clip(z, -500, 500))))
        at = end + n_out
    p = np.exp(z - z.max(axis=1, keepdims=True))
    error = (p / p.sum(axis=1, keepdims=True) - np.eye(layers[-1])[y]) / len(y)
    slopes: list[np.ndarray] = []
    for matrix, value in zip(reversed(matrices), reversed(values[:-1])):
        slopes[:0] = [(value.T @ error).ravel(), error.sum(axis=0)]
        error = (error @ matrix.T) * value * (1 - value)
    return np.concatenate(slopes)


def adam_round(rows: DataFrame, layers: list[int], weights: np.ndarray) -> np.ndarray:
    """The weights after one round on ``task_rows``: the tasks' mean, each counting by its rows."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, mean, square, step, n = weights.copy(), 0.0, 0.0, 0, 0
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, layers[0])
            y = batch["y"].to_numpy().astype(int)
            n += len(y)
            for at in [*range(0, len(y), BATCH_ROWS)] * PASSES:
                slope = gradient(w, layers, x[at:at + BATCH_ROWS], y[at:at + BATCH_ROWS])
                step += 1
                mean = DECAY * mean + (1 - DECAY) * slope
                square = SQUARES_DECAY * square + (1 - SQUARES_DECAY) * slope**2
                w -= RATE * mean / (1 - DECAY**step) / (np.sqrt(square / (1 - SQUARES_DECAY**step)) + 1e-8)
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "w": [w]})

    parts = rows.mapInArrow(train, "n long, w array<double>").select("n", F.posexplode("w").alias("i", "w"))
    # Rounded, so that the order in which the tasks end does not show.
    mean = F.round(F.sum(F.col("n") * F.col("w")) / F.sum("n"), 10)
    return np.array([r["w"] for r in parts.groupBy("i").agg(mean.alias("w")).orderBy("i").collect()])
