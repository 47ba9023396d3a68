"""Mix sources to target weights: whole documents, chosen by a hash threshold per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm.common import key_cuts, read, stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   limit: float) -> DataFrame:
    """One row per source with the words the mix should take from it.

    Sources in code-point order (null last) get the weights in turn and share
    ``share`` times all words.  A target stops at ``limit`` times its source's
    own words; what is over goes to the others by weight.  That is one common
    level ``words per weight``: sources are ordered by the level that fills
    them, and the level follows from the running sums.
    """
    everyone = Window.partitionBy()
    order = everyone.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
               .withColumn("most", F.col("source_size") * F.lit(float(limit))))
    filled = (everyone.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    before = lambda c: F.coalesce(F.sum(c).over(filled), F.lit(0))
    level = ((F.sum("source_size").over(everyone) * float(share) - before("most"))
             / (F.sum("weight").over(everyone) - before("weight")))
    levels = (weighed.withColumn("level", level)
              .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                                                F.col("level"))).over(everyone)))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
        limit: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies``.  A source
    whose target is 1.3 times its words gives every document once and those
    whose hash lies under a threshold once more.  The threshold comes from
    word sums per hash bucket, so nothing is sorted, and the same documents
    are chosen on every run.  A null text has size 0; rows that repeat a
    ``doc_id`` are taken or left together.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size"),
                               F.shiftrightunsigned(F.xxhash64("doc_id"), 32).alias("key")))
    sources = stored(source_targets(sizes, weights, share, limit))
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    sources = sources.withColumn("whole", whole)
    rows = sizes.withColumnRenamed("source", "part")
    cuts = key_cuts(rows, sources.select(
        F.col("source").alias("part"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")))
    s, t, c = sizes.alias("s"), sources.alias("t"), cuts.alias("c")
    under = F.coalesce((F.col("s.key") < F.col("c.cut")).cast("int"), F.lit(0))
    return (s.join(t, F.col("s.source").eqNullSafe(F.col("t.source")))
            .join(c, F.col("s.source").eqNullSafe(F.col("c.part")), "left")
            .select("s.doc_id", "s.source", "s.size", "t.source_size", "t.target",
                    (F.col("t.whole") + under).cast("int").alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, its columns unchanged."""
    taken = (mix(docs, **options).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max("copies").alias("copies")).where("copies > 0")
             .select("_id", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    return (docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"]))
            .select(*[docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the 3:1:2 mix takes from it."""
    return (mix(read(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))
