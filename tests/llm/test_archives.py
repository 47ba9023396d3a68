"""Token files, periodic runs and Merkle proofs against plain versions, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import merkle, periodic_runs, token_files
from courtside.llm.common import mixed


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# --- periodic runs -----------------------------------------------------------------------

def plain_runs(words: list, exponent: int) -> list[tuple]:
    """``start, end, period`` by comparing the words with themselves at every distance."""
    found: dict = {}
    for p in range(1, len(words) // exponent + 1):
        i = p
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - p]:
                j += 1
            if j - i + p >= exponent * p and j > i:
                found.setdefault((i - p, j), p)
            i = j + 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("exponent", [2, 4])
def test_runs_match_brute_force_however_the_words_arrive(exponent):
    rng = random.Random(exponent)
    for _ in range(400):
        n = rng.randint(0, 70)
        words = rng.choices(range(rng.choice([1, 2, 3])), k=n)
        hashes, whole = mixed(np.array(words, np.uint64), 0), periodic_runs.SquareCatcher(n // exponent, exponent)
        whole.append(hashes)
        pieces, at = periodic_runs.SquareCatcher(n // exponent, exponent), 0
        while at < n:
            size = rng.randint(1, 6)
            pieces.append(hashes[at:at + size])
            at += size
        assert [tuple(r) for r in whole.runs().tolist()] == plain_runs(words, exponent)
        assert pieces.runs().tolist() == whole.runs().tolist()


def test_repeats_collapse_to_their_first_period(spark):
    texts = {0: "x " + "buy now " * 5 + "y", 1: "a a a a a a", 2: "a a a a a", 3: None, 4: " \n", 5: "same same",
             6: "  z z", 7: " ".join(f"w{i % 3000}" for i in range(12500))}
    table = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in periodic_runs.collapsed_runs(table.repartition(3)).collect()}
    runs = {i: [tuple(x) for x in r["runs"]] for i, r in got.items()}
    assert runs == {0: [(1, 10, 2)], 1: [(0, 6, 1)], 2: [], 3: [], 4: [], 5: [], 6: [], 7: [(0, 12500, 3000)]}
    assert [got[i]["text"] for i in range(7)] == ["x buy now y", "a", "a a a a a", "", "", "same same", "  z z"]
    assert got[7]["text"] == " ".join(f"w{i}" for i in range(3000))
    assert periodic_runs.collapsed_runs(table.limit(0)).count() == 0


# --- Merkle proofs -----------------------------------------------------------------------

def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    paths, covered = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in covered[i]:
                    paths[leaf].append(("".join(nodes[k] for k in run if k < i), "".join(nodes[k] for k in run if k > i)))
        nodes, covered = ([digest(*[nodes[k] for k in r]) for r in runs], [sum((covered[k] for k in r), []) for r in runs])
    return nodes[0], paths


def test_proofs_match_a_plain_tree_and_show_changes(spark):
    sizes = {None: 3, "a": 1, "B": 4, "é": 82, "big": 700, "b": 9}
    rows = [(i, s, "de" if i % 3 else None, i, f"text {i}\n") for i, s in
            enumerate(s for s, n in sizes.items() for _ in range(n))]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    changed = F.when(F.col("doc_id") % 2 == 0, F.lit("other")).otherwise(F.col("text"))
    leaves = docs.repartition(5).select("doc_id", "source", merkle.leaf_digest(*merkle.FIELDS).alias("leaf"),
                                        merkle.leaf_digest(*merkle.FIELDS[:-1], changed).alias("copy"),
                                        F.lit(1).alias("level0"))
    got = {r["doc_id"]: r for r in merkle.prove(leaves).withColumn("folded", merkle.folded("copy", "proof")).collect()}

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees: dict = {}
    for row in sorted(rows):
        trees.setdefault(row[1], []).append((row[0], digest(*map(field, row))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    folded = {s: plain_tree([leaf for _, leaf in trees[s]]) for s in names}
    root, tops = plain_tree([folded[s][0] for s in names])
    assert len(got) == len(rows)
    for s, top in zip(names, tops):
        for (i, leaf), path in zip(trees[s], folded[s][1]):
            r = got[i]
            assert (r["leaf"], r["subroot"], r["root"]) == (leaf, folded[s][0], root)
            assert [tuple(x) for x in r["proof"]] == path + top
            assert (r["folded"] == root) == (i % 2 == 1)


def test_proofs_of_odd_tables(spark):
    schema = "doc_id long, source string, leaf string"
    assert merkle.prove(spark.createDataFrame([], schema)).count() == 0
    only = merkle.prove(spark.createDataFrame([(None, None, "x")], schema)).first()
    assert (only["subroot"], only["root"], only["proof"]) == ("x", "x", [])
    same = merkle.prove(spark.createDataFrame([(1, "s", "x")] * 3 + [(None, "s", "y")], schema)).collect()
    assert {r["root"] for r in same} == {digest(digest("y", "x", "x"), digest("x"))} and len(same) == 4


# --- token files -------------------------------------------------------------------------

def test_token_files_hold_one_sequence(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, plain = random.Random(4), Tokenizer.from_file(path)
    texts = [None, "", " ", "a<|endoftext|>b", "\n\n x", "é" * 3000] + [
        " ".join(rng.choices(["red", "Fox", "12", "it's", "\n"], k=rng.randint(1, 90))) for _ in range(600)]
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(table.repartition(7), folder, path)
    rows = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], r["ids"]) for r in rows] == list(enumerate(ids))
    assert [r["start"] for r in rows] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    checksum = F.arrow_udf(token_files.ids_checksum, "long")
    sums = {r[0]: r[1] for r in token_files.read_tokens(spark, folder).select("doc_id", checksum("ids")).collect()}
    assert sums == {i: zlib.crc32(np.array(x, "<u4").tobytes()) for i, x in enumerate(ids)}

    some = token_files.read_tokens(spark, folder, documents=[5, 77])
    assert sorted((r["doc_id"], r["ids"]) for r in some.collect()) == [(5, ids[5]), (77, ids[77])]
    low, high = rows[200]["start"] + 1, rows[230]["start"]
    near = token_files.read_tokens(spark, folder, span=(low, high))
    assert sorted(r["doc_id"] for r in near.collect()) == list(range(200, 230))
    assert token_files.read_tokens(spark, folder, span=(0, 0)).count() == 0


def test_token_files_of_an_empty_table(spark, tmp_path):
    table = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(table, str(tmp_path / "none"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0
