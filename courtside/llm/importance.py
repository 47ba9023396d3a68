"""Choose training text by importance: how much likelier a good-text model finds it than raw text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import key_cuts, mixed, read, stored, words
from courtside.llm.tokens import small_batches

BUCKETS = 1 << 14
LABEL_SAMPLE = 20_000
PRIOR = 20.0


def gram_buckets(texts: pa.Array):
    """Buckets of the hashed words and word pairs of each text: ``(text number, bucket)``.

    A word that follows itself is the same pair for every word, so that
    stuttering text of any vocabulary looks alike.
    """
    starts, hashes = words(texts, punctuation=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    pair = owner[1:] == owner[:-1]
    pairs = np.where(hashes[1:] == hashes[:-1], 0, mixed(hashes[:-1], 1) ^ mixed(hashes[1:], 2))[pair]
    grams = mixed(np.concatenate([hashes, pairs]), 3)
    return np.concatenate([owner, owner[1:][pair]]), (grams >> np.uint64(50)).astype(np.int64)


def gram_counts(docs: DataFrame, target_ids: np.ndarray) -> np.ndarray:
    """How often each bucket occurs in all documents and in the target's: two rows of counts."""
    ids = docs.sparkSession.sparkContext.broadcast(target_ids)

    def count(batches):
        sums = np.zeros((2, BUCKETS), np.int64)
        for b in small_batches(batches):
            owner, grams = gram_buckets(b.column(1))
            chosen = np.isin(b.column(0).fill_null(-1).to_numpy(), ids.value)
            sums[0] += np.bincount(grams, minlength=BUCKETS)
            sums[1] += np.bincount(grams[chosen[owner]], minlength=BUCKETS)
        at = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, sums[0][at], sums[1][at])],
                                         ["bucket", "every", "target"])

    counts = (docs.select(F.col("doc_id").cast("long"), "text")
              .mapInArrow(count, "bucket long, every long, target long")
              .groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("target").alias("target"))
              .toPandas())
    out = np.zeros((2, BUCKETS))
    out[:, counts["bucket"]] = counts[["every", "target"]].to_numpy(float).T
    return out


def weigh(docs: DataFrame, target_ids: np.ndarray, seed: int) -> DataFrame:
    """``doc_id, log_weight, key``: the key orders documents by weight plus Gumbel noise, best first.

    The weight of a text is the log ratio of its likelihood under the target's
    and the whole corpus's n-gram model.  The text itself is left out of both
    models, or unlabelled texts would look unlike the target for their own
    rare words.  ``PRIOR`` counts keep rare buckets near a ratio of one.
    """
    known = docs.sparkSession.sparkContext.broadcast((gram_counts(docs, target_ids), target_ids))

    def weights(batches):
        (every, target), ids = known.value
        share = target.sum() / max(every.sum(), 1)
        for b in small_batches(batches):
            owner, grams = gram_buckets(b.column(1))
            names = b.column(0).fill_null(-1).to_numpy()
            places, own = np.unique(owner * BUCKETS + grams, return_counts=True)
            owner, grams = np.divmod(places, BUCKETS)
            likely = target[grams] - own * np.isin(names, ids)[owner]
            expected = (every[grams] - own) * share
            weight = np.bincount(owner, own * np.log((likely + PRIOR) / (expected + PRIOR)), b.num_rows)
            even = ((mixed(mixed(names.view(np.uint64), seed), seed + 1) >> np.uint64(11)) + 0.5) / 2.0**53
            bits = (weight - np.log(-np.log(even))).astype(np.float32).view(np.int32).astype(np.int64)
            size = bits & 0x7FFFFFFF
            key = np.where(bits >= 0, 2**31 - 1 - size, 2**31 + size)  # falling in the float's value
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(weight), pa.array(key)],
                                             ["doc_id", "log_weight", "key"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(weights, "doc_id long, log_weight double, key long"))


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight that best tells good from bad rows, in the middle of the gap that it falls into."""
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    if not good.any() or good.all():
        return -np.inf
    bad_below = np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    good_below = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    at = int(np.argmax(bad_below - good_below))
    edges = np.concatenate([[-np.inf], weights, [np.inf]])
    return float((edges[at] + edges[at + 1]) / 2)


def resample(docs: DataFrame, labels: DataFrame, label_sample: int = LABEL_SAMPLE,
             seed: int = 7) -> DataFrame:
    """Score every document and keep the sample that resembles good text.

    The target model is fitted on documents labelled ``quality = 1`` (a fixed
    sample of at most ``label_sample`` labelled rows), the raw model on all
    documents.  ``log_weight`` is the log likelihood ratio of a whole text.
    Adding Gumbel noise and keeping the ``k`` largest draws ``k`` documents
    without replacement in proportion to their weight.  ``k`` is the number of
    documents above the weight that best separates the labelled rows.

    Returns ``doc_id, log_weight, keep`` per row.  A null or empty text has
    weight 0.  Without labels of both kinds everything is kept.
    """
    known = (labels.where("quality is not null and doc_id is not null")
             .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
             .limit(label_sample).toPandas())
    good = known[known["quality"] == 1]["doc_id"].to_numpy(np.int64)
    scored = stored(weigh(docs, good, seed))
    sample = docs.sparkSession.createDataFrame(
        list(zip(known["doc_id"].tolist(), known["quality"].tolist())), "doc_id long, quality int")
    seen = scored.join(F.broadcast(sample), "doc_id").select("log_weight", "quality").toPandas()
    cut = best_cut(seen["log_weight"].to_numpy(float), seen["quality"].to_numpy() == 1)
    k = scored.where(F.col("log_weight") >= cut).count()
    rows = scored.select(F.lit(0).alias("part"), "key", F.lit(1).alias("size"))
    cuts = key_cuts(rows, docs.sparkSession.createDataFrame([(0, k)], "part int, budget long")).collect()
    last = cuts[0]["cut"] if cuts else 2**32
    return scored.select("doc_id", "log_weight", (F.col("key") < last).alias("keep"))


def kept_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the sample keeps, their columns unchanged."""
    keep = (resample(docs, labels, **options).where("keep")
            .select(F.col("doc_id").alias("_id")).distinct())
    return docs.join(keep, docs["doc_id"].eqNullSafe(keep["_id"]), "left_semi")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether the good-text sample keeps it."""
    return resample(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
