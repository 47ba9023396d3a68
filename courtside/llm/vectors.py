"""Vector tables in blocks: shared by the searches over embeddings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def usable(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """``vec_id, v`` with components as doubles, without null vectors, components or non-finite ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col(column).cast("array<double>")
    return (vectors.where(F.col(column).isNotNull() & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("vec_id"), v.alias("v"))
            .where(F.forall("v", finite)))


def matrix(rows, dims: int | None = None) -> np.ndarray:
    """Vectors as the rows of one array; shorter ones end in zeros."""
    width = max([dims or 0, *(len(r) for r in rows)])
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def nearest_in_blocks(index: DataFrame, blocks: int, queries: DataFrame, search: Callable,
                      schema: str, tasks: int = 64, least: int = 128) -> DataFrame:
    """Put a stated query set to every block of an index.

    ``index`` has one row ``block, data`` per block; ``queries`` has ``vec_id,
    v``.  A task loads a block once and the queries stream past it:
    ``search(data)`` gives a function from a frame of queries to one of hits.
    There is a task per block.  Only an index of fewer blocks than ``tasks``
    shares each block's queries among several, of at least ``least`` queries.
    """
    parts = max(1, min(-(-queries.count() // least), -(-tasks // blocks)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
    rows = (index.withColumn("part", each(parts))
            .unionByName(asked.withColumn("block", each(blocks)), allowMissingColumns=True)
            .repartition(blocks * parts, "block", "part")
            .sortWithinPartitions("block", "part", F.col("data").isNull()))

    def stream(frames):
        answer = None
        for frame in frames:
            loads = np.flatnonzero(frame["data"].notna())
            for start, end in zip([0, *loads], [*loads, len(frame)]):
                if start < end and frame["data"].iloc[start] is not None:
                    answer, start = search(frame["data"].iloc[start]), start + 1
                if start < end:
                    yield answer(frame.iloc[start:end])

    return rows.select("data", "vec_id", "v").mapInPandas(stream, schema)


def ranked(hits: DataFrame, best: "F.Column", count: int) -> DataFrame:
    """The first ``count`` hits of each query in the given order, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(best, "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
