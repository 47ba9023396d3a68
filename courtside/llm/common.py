"""Helpers shared by the text operators: tables, stored intermediates, words as hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.session import fresh_dir
from courtside.sources.tables import table_path

KEY_BITS = 32
_STEP = 8


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that survive lost executors, and the
    planner knows their real size when it chooses between join strategies.
    """
    path = fresh_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(texts: pa.Array, lower: bool = False, punctuation: bool = False):
    """Words of each text as 64-bit hashes: ``(starts, hashes)``.

    Text ``i`` owns ``hashes[starts[i]:starts[i + 1]]``.  Words are split at
    white space; with ``punctuation`` runs of symbols become words of their
    own.  Null reads as the empty text.
    """
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.utf8_lower(texts)
    if punctuation:
        texts = pc.replace_substring_regex(texts, r"([^\p{L}\p{N}\s]+)", r" \1 ")
    lists = pc.utf8_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
    real = (names != "")[index] if len(names) else np.zeros(0, bool)
    offsets = lists.offsets.to_numpy()
    starts = np.concatenate([[0], np.cumsum(real)])[offsets - offsets[0]]
    return starts, hashes[index[real]]


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """A seeded one-to-one scramble of 64-bit values, used as a random order."""
    with np.errstate(over="ignore"):
        x = (values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(31)
        return x * np.uint64(0x94D049BB133111EB)


def key_cuts(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each ``part``, the key below which rows add up to its budget.

    ``rows`` has ``part, key, size`` with keys of 32 bits, ``budgets`` has one
    row ``part, budget``.  Sizes are summed in 256 buckets of the keys' first
    byte; only the bucket where the running sum passes the budget is summed
    again by the next byte, so no rows are sorted.  A part whose rows all fit
    has no row in the result ``part, cut``.
    """
    # Stored, so that the bucket stays a join key: as a constant it would leave a cross join.
    state = stored(budgets.select("part", F.lit(0).cast("long").alias("bucket"),
                                  F.col("budget").cast("double").alias("budget"),
                                  F.lit(0.0).alias("words")))
    for shift in range(KEY_BITS - _STEP, -1, -_STEP):
        r, s = rows.alias("r"), state.alias("s")
        bucket = F.shiftright("r.key", shift)
        sums = (r.join(s, F.col("r.part").eqNullSafe(F.col("s.part"))
                       & (F.shiftright("r.key", shift + _STEP) == F.col("s.bucket")))
                .groupBy("s.part", "s.budget", bucket.alias("bucket"))
                .agg(F.sum("r.size").cast("double").alias("words")))
        before = F.sum("words").over(Window.partitionBy("part").orderBy("bucket")) - F.col("words")
        state = stored(sums.withColumn("before", before)
                       .where("before <= budget and budget < before + words")
                       .select("part", "bucket", (F.col("budget") - F.col("before")).alias("budget"),
                               "words"))
    nearest = F.when(F.col("words") <= 2 * F.col("budget"), 1).otherwise(0)
    return stored(state.select("part", (F.col("bucket") + nearest).alias("cut")))


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of 8 MB, whatever the input, that holds every hash of a one-column frame.

    ``held`` then tells which rows of a scan can belong to a set of any size,
    so that only those travel to the exact join.
    """
    place = F.shiftrightunsigned(F.col(hashes.columns[0]), 38)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    chunks = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << 20, np.uint64)
    out[chunks["at"]] = chunks["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def held(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be in the set behind a bit filter."""
    place = hashes >> np.uint64(38)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def whole_groups(batches, rows: int = 50_000):
    """Regroup a sorted stream of Arrow batches so that rows with equal first columns stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``a, b`` pairs: ``id, component`` (its smallest id) of every linked id.

    Alternates two steps until nothing changes: every node hands its larger,
    then its smaller neighbours to the smallest id around it.  Both are an
    aggregation and a join, so no component has to fit into one task.
    """
    sign = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    before, now = None, sign(edges)
    while before != now:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = stored(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .distinct())
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(edges.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.*").where("a <> b").distinct())
        before, now = now, sign(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
