"""Near-duplicate documents by Order MinHash, verified by alignment."""

from __future__ import annotations

from bisect import bisect_left
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.common import bit_filter, components, held, mixed, read, stored, words
from courtside.llm.tokens import small_batches

SHINGLE = 5
SKETCHES, MINIMA = 20, 4


def labelled_shingles(texts: pa.Array):
    """Five-word shingles of each text, told apart by their occurrence: ``(starts, shingles, digests)``.

    The second ``a b c d e`` of a text differs from the first, so every
    shingle is unique within its text.  A text under five words is one
    shingle; one without words has none.  ``digests`` are 128 bits of the
    whole word sequence, as two columns.
    """
    starts, hashes = words(texts, lower=True)
    counts = np.diff(starts)
    place = np.arange(len(hashes)) - np.repeat(starts[:-1], counts)
    sums = [np.add.reduceat(np.append(mixed(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), seed), np.uint64(0)),
                            starts[:-1]) for seed in (11, 12)]
    digests = np.where(counts[:, None] > 0, np.stack(sums, 1), 0).astype(np.uint64)
    size = np.where(counts > 0, np.maximum(1, counts - SHINGLE + 1), 0)
    ends = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(starts[:-1] - ends[:-1], size) + np.arange(ends[-1])
    last = np.repeat(starts[1:], size)
    rolled = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        inside = at + i < last
        rolled[inside] = mixed(rolled[inside] ^ hashes[at[inside] + i], 20 + i)
    owner = np.repeat(np.arange(len(texts)), size)
    order = np.lexsort((rolled, owner))
    new = np.ones(len(order), bool)
    new[1:] = (rolled[order][1:] != rolled[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    run = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    rolled[order] += run.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return ends, rolled, digests


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Order MinHash: per random order, the few smallest shingles, hashed in the order of the text.

    Two texts agree on a sketch if the same shingles are smallest in both and
    stand in the same order, which favours texts a few edits apart over texts
    that share shuffled passages.  The shortest texts also give every ordered
    choice of four shingles, as one added word would often part them.
    """
    ranked = np.stack([mixed(shingles, 100 + i) for i in range(SKETCHES)])
    if len(shingles) > MINIMA:
        places = np.sort(np.argpartition(ranked, MINIMA - 1, 1)[:, :MINIMA], 1)
        ranked = np.take_along_axis(ranked, places, 1)
    out = np.arange(SKETCHES).astype(np.uint64)
    for column in ranked.T:
        out = mixed(out ^ column, 99)
    if len(shingles) not in (MINIMA, MINIMA + 1):
        return out
    choices = np.array(list(combinations(shingles, MINIMA)), np.uint64)
    every = np.full(len(choices), SKETCHES, np.uint64)
    for column in choices.T:
        every = mixed(every ^ column, 99)
    return np.concatenate([out, every])


def parity(shingles: np.ndarray) -> np.ndarray:
    """1,024 parity bits.  Two texts differ in at least as many shingles as in parity bits."""
    odd = np.bincount((shingles & np.uint64(1023)).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, similarity: float) -> float:
    """Shingles in the best alignment of two texts, as a share of all their distinct places.

    The alignment pairs equal shingles without crossings, inside a band: a
    pair further off the diagonal than the edits that ``similarity`` allows
    cannot be part of a good enough alignment.
    """
    band = (1 - similarity) / (1 + similarity) * (len(a) + len(b)) + 1
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    partner = order[at]
    pairs = partner[(b[partner] == a) & (np.abs(partner - np.arange(len(a))) <= band)]
    if len(pairs) < 2 or (np.diff(pairs) > 0).all():
        chain = len(pairs)
    else:
        tails: list[int] = []
        for p in pairs.tolist():
            i = bisect_left(tails, p)
            tails[i:i + 1] = [p]
        chain = len(tails)
    return chain / (len(a) + len(b) - chain)


def sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, size, sketches, parity`` of every document with an id; texts without words have no sketches."""
    def rows(batches):
        for b in small_batches(batches):
            starts, shingles, digests = labelled_shingles(b.column(1))
            each = [shingles[starts[i]:starts[i + 1]] for i in range(b.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([d.tobytes() for d in digests], pa.binary()), pa.array(np.diff(starts)),
                 pa.array([sketch(x).view(np.int64) if len(x) else [] for x in each], pa.list_(pa.int64())),
                 pa.array([parity(x) for x in each], pa.list_(pa.int64()))],
                ["doc_id", "digest", "size", "sketches", "parity"])

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(rows, "doc_id long, digest binary, size long, sketches array<long>, parity array<long>"))


def verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``a, b, same`` for each pair of ids, by aligning the two texts."""
    def align(batches):
        for b in small_batches(batches):
            sides = [labelled_shingles(b.column(i)) for i in (2, 3)]
            same = [aligned_similarity(*(s[starts[i]:starts[i + 1]] for starts, s, _ in sides), similarity) >= similarity - 1e-9
                    for i in range(b.num_rows)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(same, pa.bool_())], ["a", "b", "same"])

    one, two = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        align, "a long, b long, same boolean")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents in ``ids``; a bit filter keeps the other texts from travelling."""
    bits = docs.sparkSession.sparkContext.broadcast(bit_filter(ids.select(F.xxhash64("doc_id"))))

    def possible(batches):
        for b in batches:
            yield b.filter(pa.array(held(bits.value, b.column(2).to_numpy().view(np.uint64)))).select([0, 1])

    doc_id = F.col("doc_id").cast("long")
    some = (docs.where("doc_id is not null").select(doc_id.alias("doc_id"), "text", F.xxhash64(doc_id).alias("hash"))
            .mapInArrow(possible, "doc_id long, text string"))
    return some.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents that are copies of each other up to a few edits.

    Texts are compared as sequences of five-word shingles; two are linked if
    an alignment covers ``similarity`` of their shingles, and linked texts
    form a class.  Returns ``doc_id, class_id`` (the smallest ``doc_id`` of the
    class) for every row.  Null, empty and blank texts are copies of one text
    and form one class; rows without an id stand alone.

    Exact copies are collapsed first.  Texts that agree on a sketch meet in a
    group; each is aligned with the group's first text, so a group of any size
    costs one alignment per text.  Where a group still holds several classes,
    all pairs across them that parity bits cannot rule out are aligned as
    well, so no link depends on the choice of the first text.
    """
    rows = stored(sketched(docs))
    copies = stored(rows.groupBy("digest").agg(F.min(F.struct("doc_id", "size", "sketches", "parity")).alias("t"))
                    .select("digest", "t.*"))
    groups = stored(copies.select("doc_id", "size", F.explode("sketches").alias("sketch")).distinct())
    firsts = (groups.groupBy("sketch").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("sketch", "first"))
    met = stored(groups.join(firsts, "sketch"))
    pairs = stored(met.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct())
    texts = stored(texts_of(docs, stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())))
    tried = stored(verified(pairs, texts, similarity))
    links = tried.where("same").select("a", "b")
    classes = components(links)
    labelled = (met.join(classes, met["doc_id"] == classes["id"], "left")
                .select("sketch", "doc_id", "size", F.coalesce("component", "doc_id").alias("class")))
    split = labelled.groupBy("sketch").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    mixed_groups = stored(labelled.join(split.select("sketch"), "sketch")
                          .join(copies.select("doc_id", "sketches", "parity"), "doc_id"))
    x, y = mixed_groups.alias("x"), mixed_groups.alias("y")
    differing = sum(F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(16))
    allowed = (F.col("x.size") + F.col("y.size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    across = (x.join(y, (F.col("x.sketch") == F.col("y.sketch")) & (F.col("x.class") < F.col("y.class"))
                     & (F.least("x.size", "y.size") >= similarity * F.greatest("x.size", "y.size"))
                     & (differing <= allowed)
                     & (F.col("x.sketch") == F.array_min(F.array_intersect("x.sketches", "y.sketches"))))
              .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"))
              .join(pairs, ["a", "b"], "left_anti"))
    more = stored(verified(across, texts, similarity).where("same").select("a", "b"))
    if not more.isEmpty():
        classes = components(links.union(more))
    owner = copies.select("digest", F.col("doc_id").alias("owner"))
    grouped = (rows.join(owner, "digest").join(classes, F.col("owner") == F.col("id"), "left")
               .select("doc_id", F.coalesce("component", "owner").alias("class_id")))
    alone = docs.where("doc_id is null").select(F.col("doc_id").cast("long"))
    return grouped.union(alone.select("doc_id", F.col("doc_id").alias("class_id")))


def one_per_class(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate class, columns unchanged.

    An id that several texts share stays if any of them is the first of its class.
    """
    rest = (near_duplicates(docs, similarity).groupBy(F.col("doc_id").alias("_id")).agg(F.max("class_id").alias("_class"))
            .where("_id <> _class").select("_id"))
    return docs.join(rest, docs["doc_id"] == rest["_id"], "left_anti")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
