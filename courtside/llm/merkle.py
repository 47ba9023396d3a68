"""A Merkle manifest of a document table: a proof for every document, and checks of received copies.

Each source's documents are the leaves of one tree, in the order of their
ids; the roots of these trees are the leaves of a last tree.  Every node is
labelled with the interval ``[low, high)`` of leaf ranks that it covers.  A
document's proof lists the siblings it meets on the way to the root, so a
copy can be checked without any other document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.llm.common import stored

FANOUT = 3
#: Levels of a tree that are folded, and attached to the nodes below, in one step.
BAND = 4
WIDTH = FANOUT**BAND
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's fields: each ``-`` if null, else its UTF-8 length, a colon and its value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def label(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add each row's interval ``low, high`` in its tree and the tree's ``leaves``.

    Rows are sorted once over all trees, so that a tree may span any number of
    tasks; a row's rank is its place in its task after what earlier tasks hold
    of the tree.
    """
    keys = [tree, *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_at", F.monotonically_increasing_id())
                    .withColumn("_task", F.shiftright("_at", 33)))
    shares = placed.groupBy(tree, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    before = F.sum("_n").over(whole.orderBy("_task")) - F.col("_n")
    shares = stored(shares.select(tree, "_task", (before - F.col("_first")).alias("_shift"),
                                  F.sum("_n").over(whole).alias("leaves")))
    low = F.col("_at") + F.col("_shift")
    return (placed.join(shares, [tree, "_task"])
            .select(*rows.columns, low.alias("low"), (low + 1).alias("high"), "leaves"))


def fold(nodes: DataFrame, tree: str, width: int) -> DataFrame:
    """Gather nodes, each ``width`` leaves wide, into families and fold each by up to ``BAND`` levels.

    A family holds its ``members`` in order and the digests of its ``levels``
    from them up; ``height`` tells how many levels there are until one node of
    the tree is left, ``digest`` is the family's own node.
    """
    family = F.expr(f"low div {width * WIDTH}")
    rest = F.ceil(F.col("leaves") / width)
    height = sum((F.when(rest > FANOUT**i, 1).otherwise(0) for i in range(BAND)), F.lit(0))
    out = (nodes.groupBy(tree, family.alias("family"), "leaves")
           .agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest", "kept"))).alias("members"))
           .withColumn("level0", F.transform("members", lambda m: m["digest"])))
    for i in range(BAND):
        runs = F.sequence(F.lit(0), F.floor((F.size(f"level{i}") - 1) / FANOUT).cast("int"))
        out = out.withColumn(f"level{i + 1}", F.transform(runs, lambda r: F.sha2(
            F.array_join(F.slice(f"level{i}", r * FANOUT + 1, FANOUT), ""), 256)))
    levels = F.array(*[f"level{i}" for i in range(BAND + 1)])
    return out.select(tree, "leaves", "members", levels.alias("levels"), height.alias("height"),
                      F.col("members")[0]["low"].alias("low"),
                      F.element_at("members", -1)["high"].alias("high"),
                      levels[height][0].alias("digest"))


def siblings(low: Column, width: int) -> Column:
    """The nodes that, level by level within a family, share a parent with the one covering leaf ``low``.

    One entry ``before, after`` per level: the digests on either side of that
    node in its parent's interval.
    """
    steps = F.array(*[F.lit(width * FANOUT**i) for i in range(BAND)])

    def gap(level: Column) -> Column:
        at = F.floor((low - F.col("low")) / steps[level]).cast("int")
        nodes, turn = F.col("levels")[level], at % FANOUT
        return F.struct(F.array_join(F.slice(nodes, at - turn + 1, turn), "").alias("before"),
                        F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - turn), "").alias("after"))

    return F.transform(F.slice(F.array(*map(F.lit, range(BAND))), F.lit(1), F.col("height")), gap)


def grow(leaves: DataFrame, tree: str) -> tuple[list[DataFrame], DataFrame]:
    """Families of every band from the leaves up, and each tree's root as ``tree, root``."""
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    bands, nodes, width = [], leaves, 1
    while not bands or width < most:
        bands.append(stored(fold(nodes, tree, width)))
        nodes = bands[-1].select(tree, "low", "high", "leaves", "digest", F.lit(None).cast("int").alias("kept"))
        width *= WIDTH
    return bands, nodes.select(tree, F.col("digest").alias("root"))


def attach(bands: list[DataFrame], tree: str, ends: DataFrame) -> DataFrame:
    """Hand every leaf the siblings of itself and all its ancestors: ``kept, path, root``.

    ``ends`` has ``root`` and the ``path`` that follows it, for each tree.
    From the top band down, a family finds the one family of the next band
    whose interval contains its own and which already has its path.  A key of
    these joins has at most ``WIDTH`` rows, however large a tree is.
    """
    upper = bands[-1].join(ends, tree)
    for band in range(len(bands) - 2, -1, -1):
        width = WIDTH**(band + 1)
        bucket = F.expr(f"low div {width * WIDTH}").alias("bucket")
        inner = bands[band].select(tree, bucket, F.struct("low", "high", "height", "levels", "members").alias("inner"))
        outer = upper.select(tree, bucket, "low", "high", "height", "levels", "path", "root")
        within = (F.col("low") <= F.col("inner.low")) & (F.col("inner.high") <= F.col("high"))
        path = F.concat(siblings(F.col("inner.low"), width), "path")
        # The path reads the outer family's columns, so it comes before the inner ones take their names.
        upper = (inner.join(outer, [tree, "bucket"]).where(within).withColumn("path", path)
                 .select(tree, "inner.*", "path", "root"))
    return (upper.withColumn("member", F.explode("members"))
            .select("member.kept", F.concat(siblings(F.col("member.low"), 1), "path").alias("path"), "root"))


def prove(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to a table with ``doc_id, source, leaf``.

    ``subroot`` is the root of the source's tree, ``root`` that of the whole
    table.  ``proof`` lists, from the leaf up, the digests ``before`` and
    ``after`` it in each run.  Null sources and ids come first; rows with equal
    ids are ordered by their leaf, and rows that repeat another are leaves of
    their own.  An empty table has no root and gives no rows.
    """
    # A key without nulls that sorts like the source: null first, then by bytes.
    named = leaves.select(F.coalesce(F.concat(F.lit("."), "source"), F.lit("")).alias("tree"), "doc_id",
                          F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("kept"))
    bands, subroots = grow(label(named, "tree", "doc_id", "digest"), "tree")
    sources = subroots.select(F.lit("").alias("all"), "tree", F.col("root").alias("digest"),
                              F.struct("tree", "root").alias("kept"))
    upper_bands, last = grow(label(sources, "all", "tree"), "all")
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    ends = stored(attach(upper_bands, "all", last.withColumn("path", nothing))
                  .select("kept.tree", "path", F.col("kept.root").alias("root"), F.col("root").alias("_top")))
    top = ends.select("_top").first()
    return (attach(bands, "tree", ends.drop("_top"))
            .select("kept.*", F.col("root").alias("subroot"),
                    F.lit(top and top[0]).cast("string").alias("root"), F.col("path").alias("proof")))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; it equals the manifest's if nothing was changed."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """One SHA-256 over all sibling digests of a proof, in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)
