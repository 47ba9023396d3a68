"""Exact top-k by inner product over a bit-sliced index of integer vectors."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import read, stored
from courtside.llm.vectors import matrix, nearest_in_blocks, ranked, usable

HITS = "query_id long, vec_id long, score long"


def slice_bits(values: np.ndarray, dropped: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of each column's quantised values: ``(slices, lows)``.

    ``slices[d, s]`` is a bitmap over rows of bit ``s`` of ``(column - low) >> dropped``.
    """
    lows = values.min(0)
    coarse = (values - lows) >> dropped
    width = max(1, int(coarse.max()).bit_length())
    rows = -len(values) % 64
    bits = (coarse.T[:, None, :] >> np.arange(width)[None, :, None]) & 1
    bits = np.pad(bits.astype(np.uint8), ((0, 0), (0, 0), (0, rows)))
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64), lows


def add_slices(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Sum weighted bitmaps: ``columns[w]`` holds bitmaps worth ``2**w``.  Returns the sum's slices.

    Three bitmaps of one weight become a sum bit and a carry of the next
    weight, until one bitmap per weight is left.
    """
    total, weight = [], 0
    while weight <= max(columns, default=-1):
        here = columns.get(weight, [])
        carries = columns.setdefault(weight + 1, []) if len(here) > 1 else None
        while len(here) > 1:
            a, b = here.pop(), here.pop()
            c = here.pop() if here else None
            half = a ^ b
            if c is None:
                carries.append(a & b)
                here.append(half)
            else:
                carries.append((a & b) | (half & c))
                here.insert(0, half ^ c)
        total.append(here[0] if here else None)
        weight += 1
    return total


def top_rows(index: dict, query: np.ndarray, k: int) -> np.ndarray:
    """Rows of a block that can be among the ``k`` best for ``query``, by bitmaps alone.

    The quantised scores are built by adding slices: a weight's set bits shift
    a column's slices, negative weights count a column's complement.  Walking
    from the most significant slice down finds the k-th best quantised score;
    every row within the quantisation error of it stays in.
    """
    slices, every, dropped = index["slices"], index["every"], index["dropped"]
    columns: dict[int, list[np.ndarray]] = {}
    for d in np.flatnonzero(query):
        weight = abs(int(query[d]))
        for s, bitmap in enumerate(slices[d]):
            bitmap = bitmap if query[d] > 0 else every & ~bitmap
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    columns.setdefault(shift + s, []).append(bitmap)
    score = add_slices(columns)

    def at_least(bound: int) -> np.ndarray:
        above, equal = np.zeros_like(every), every.copy()
        for w in range(max(len(score), bound.bit_length()) - 1, -1, -1):
            bits = score[w] if w < len(score) and score[w] is not None else np.zeros_like(every)
            if bound >> w & 1:
                equal = equal & bits
            else:
                above, equal = above | (equal & bits), equal & ~bits
        return above | equal

    sure, tied, kth = np.zeros_like(every), every, 0
    for w in range(len(score) - 1, -1, -1):
        bits = score[w] if score[w] is not None else np.zeros_like(every)
        ahead = sure | (tied & bits)
        if np.bitwise_count(ahead).sum() >= k:
            tied, kth = tied & bits, kth | 1 << w
        else:
            sure, tied = ahead, tied & ~bits
    slack = int(np.abs(query).sum()) * ((1 << dropped) - 1)
    rows = at_least(max(0, kth - -(-slack >> dropped)))
    return np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))


def build_index(vectors: DataFrame, rows_per_block: int, dropped: int) -> tuple[DataFrame, int]:
    """One row ``block, data`` per block of integer vectors, and the number of blocks."""
    blocks = max(1, -(-vectors.count() // rows_per_block))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        values = matrix(group["v"].tolist()).astype(np.int64)
        slices, _ = slice_bits(values, dropped) if values.size else (np.zeros((0, 1, 1), np.uint64), 0)
        every = np.packbits(np.pad(np.ones(len(values), np.uint8), (0, -len(values) % 64)),
                            bitorder="little").view(np.uint64)
        small = np.int32 if np.abs(values).max(initial=0) < 2**31 else np.int64
        data = {"ids": group["vec_id"].to_numpy(), "values": values.astype(small),
                "slices": slices, "every": every, "dropped": dropped}
        return pd.DataFrame({"block": [int(group["block"].iloc[0])], "data": [pickle.dumps(data, 5)]})

    placed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return stored(placed.groupBy("block").applyInPandas(build, "block int, data binary")), blocks


def top_k(vectors: DataFrame, queries: DataFrame, k: int, rows_per_block: int = 65_536,
          dropped_bits: int = 2) -> DataFrame:
    """The ``k`` candidates with the largest integer inner product for each query.

    Both frames hold ``vec_id, v`` with whole numbers; a vector's product with
    itself stays below 2**63, so every score fits.  A query's own id is no
    candidate.  Each block keeps bit slices of its
    columns without the lowest ``dropped_bits``; bitmap arithmetic picks the
    rows that can still win and their exact products decide.  Rows with equal
    scores go by the smaller id.  Shorter vectors count as ending in zeros.
    """
    index, blocks = build_index(vectors, rows_per_block, dropped_bits)

    def search(data: bytes):
        block = pickle.loads(data)
        ids, values = block["ids"], block["values"]

        def answer(queries: pd.DataFrame) -> pd.DataFrame:
            hits = []
            for vec_id, given in zip(queries["vec_id"], queries["v"]):
                query = np.zeros(values.shape[1], np.int64)
                given = np.asarray(given, np.float64).astype(np.int64)[: len(query)]
                query[: len(given)] = given
                rows = top_rows(block, query, k + 1)
                rows = rows[ids[rows] != vec_id]
                score = values[rows].astype(np.int64) @ query
                best = np.lexsort((ids[rows], -score))[:k]
                hits.append(pd.DataFrame({"query_id": vec_id, "vec_id": ids[rows[best]], "score": score[best]}))
            return pd.concat(hits)

        return answer

    return ranked(nearest_in_blocks(index, blocks, queries, search, HITS), F.col("score").desc(), k)


def vector_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best inner products for every 50th embedding, components scaled to whole 256ths.

    A vector whose product with itself exceeds 64 bits has no score in whole numbers and takes no part.
    """
    whole = F.transform("v", lambda x: F.floor(x * 256).cast("double"))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    vectors = stored(usable(read(spark, data_dir, "embeddings")).select("vec_id", whole.alias("v"))
                     .where(square < 2.0**63))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
