"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import time
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from courtside.llm import (bit_slices, common, graph_search, html_layouts, html_text, importance, line_dedup, mixing,
                           order_minhash, packing, tokens, warc)
from courtside.session import fresh_dir
from courtside.sources import storage

DOCS = "doc_id long, text string, source string, first string, _gone string"
VOCABULARY = ["".join(random.Random(i).choices("abcdefgh", k=2 + i % 6)) for i in range(400)]


def prose(n: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n)


def documents() -> list[tuple]:
    """Plain texts, exact and edited copies, repeated lines, nulls, empty and long texts, odd symbols."""
    rows, rng = [], random.Random(5)
    for i in range(60):
        lines = [prose(rng.randint(1, 40), 100 * i + k) for k in range(4)]
        rows.append("\n".join(" ".join(x) for x in lines))
    for i in range(20):
        words = rows[i].split(" ")
        words[len(words) // 2] = "changed"
        rows.append(" ".join(words))
    rows += [rows[3], rows[3], None, "", " ", "\n\n", "one", " ".join(prose(9000, 1)), "a  b\tc d <|endoftext|> It's É!"]
    return [(i, t, None if i % 9 == 0 else f"s{i % 4}", "x", None) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicate_classes_match_brute_force(docs):
    sets, parent = {}, {}
    for i, text, *_ in documents():
        words, seen, shingles = (text or "").lower().split(), Counter(), set()
        for k in range(max(1, len(words) - 4) if words else 0):
            gram = tuple(words[k:k + 5])
            shingles.add((gram, seen[gram]))
            seen[gram] += 1
        sets[i], parent[i] = shingles, i

    def top(x):
        return x if parent[x] == x else top(parent[x])

    for i in sets:
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    got = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicates(docs).collect()}
    assert got == {i: top(i) for i in sets}
    assert order_minhash.one_per_class(docs).columns == docs.columns


def test_shortest_texts_one_word_apart_always_meet():
    for i in range(500):
        text = " ".join(prose(8, i))
        starts, shingles, _ = order_minhash.labelled_shingles(pa.array([text, f"new {text}", f"{text} new"]))
        plain, *longer = (set(order_minhash.sketch(shingles[a:b]).tolist()) for a, b in zip(starts, starts[1:]))
        assert all(plain & x for x in longer)


def test_copies_emptied_by_line_removal_leave_one_row(spark):
    text = "\n".join(" ".join(prose(12, i)) for i in range(3))
    table = spark.createDataFrame([(0, text), (1, text), (2, text), (3, None), (4, " ")], "doc_id long, text string")
    cleaned = line_dedup.without_repeated_lines(table).drop("lines_removed")
    assert {r["doc_id"]: r["text"] for r in order_minhash.one_per_class(cleaned).collect()} == {0: text, 1: ""}


def test_line_words_equal_split():
    texts = ["a b  a", "", " x\u3000é\u00a0x ", "b\ta\x1fq\u2003", "é" * 70_000 + " a " + "b" * 140_000 + " b", "a", "\u2014x", " ".join(prose(40_000, 3)), "\n"]
    lines = pa.array(["skipped", *texts])[1:]
    starts, hashes = line_dedup.line_words(lines)
    names = [w for t in texts for w in t.split()]
    assert np.diff(starts).tolist() == [len(t.split()) for t in texts] and len(hashes) == len(names)
    assert len(set(zip(names, hashes.tolist()))) == len(set(names)) == len(set(hashes.tolist()))
    assert line_dedup.line_words(pa.array([], pa.string()))[0].tolist() == [0]


@pytest.mark.parametrize("block", [line_dedup.BLOCK, 8])
def test_repeated_lines_match_brute_force(docs, block):
    earlier, want = [], {}
    for i, text, *_ in documents():
        kept = []
        for line in (text or "").split("\n"):
            words = frozenset(line.lower().split())
            repeats = any(len(words & e) >= 0.8 * len(words | e) for e in earlier)
            earlier += [words] if words else []
            kept += [] if repeats else [line]
        want[i] = None if text is None else "\n".join(kept)
    cleaned = line_dedup.without_repeated_lines(docs, block=block)
    assert cleaned.columns == [*docs.columns, "lines_removed"]
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == want


def test_short_lines_repeat_too(spark):
    texts = ["All rights reserved.\none two three four\n\n版权所有", "all rights reserved.\none two three four five\n\n版权所有",
             "four three two one\nrights reserved."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(table).collect()}
    assert got == {0: texts[0], 1: "", 2: "rights reserved."}


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_token_counts_equal_the_library(docs, tmp_path, name, spaces):
    plain = Tokenizer.from_file(vocabulary(name))
    want = {i: len(plain.encode(t or "", add_special_tokens=False).ids) for i, t, *_ in documents()}
    for _ in range(2):  # the second run finds every count in the cache
        got = tokens.count_tokens(docs, vocabulary(name), str(tmp_path), spaces)
        assert {r["doc_id"]: r["n_tokens"] for r in got.collect()} == want


@pytest.mark.parametrize("name, spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_token_ids_equal_the_library_for_every_letter_before_a_symbol(name, spaces):
    rng = random.Random(8)
    letters = [chr(i) for i in range(0x21, 0x30000) if unicodedata.category(chr(i))[0] in "LMNPS"]
    texts = [f"ab{c}{rng.choice('!-&(/:;@[`{~.')} x{c}{rng.choice(',.?')}{c}" for c in letters]
    gaps, parts = [" ", " ", "", "  ", "\n", "\n\n", "\t", "\xa0", "\x1c", "\r\n"], ["ab", "É", "İ", "don't", "12", "...", "<|", "字", "\x1f", ","]
    texts += ["KAYSERİ.", *("".join(rng.choice(parts) + rng.choice(gaps) for _ in range(6)) for _ in range(20_000))]
    ours, plain = tokens.PieceTokenizer(vocabulary(name), spaces), Tokenizer.from_file(vocabulary(name))
    for i in range(0, len(texts), 5000):
        some = texts[i:i + 5000]
        want = [e.ids for e in plain.encode_batch(some, add_special_tokens=False)]
        assert [x.tolist() for x in ours.texts_ids(pa.array(some))] == want
        assert ours.counts(pa.array(some)).tolist() == list(map(len, want))


def test_packing_holds_every_id_once(docs):
    plain = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t, *_ in documents()}
    rows = packing.packed_sequences(docs, vocabulary("word_bpe_49k.json")).collect()
    for r in rows:
        assert zlib.crc32(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes()) == r["ids_crc32"]
    for key, place, total in (("doc_id", "start", None), ("sequence_id", "offset", packing.WINDOW)):
        ends: dict = {}
        for r in sorted(rows, key=lambda r: (r[key], r[place])):
            assert r[place] == ends.get(r[key], 0)
            ends[r[key]] = r[place] + r["length"]
        assert max(ends.values()) <= (total or 10**9)
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))


def test_packing_one_common_length_needs_no_padding():
    plan = packing.Plan({17 * 64: 1000})
    plan.solve(3)
    plan.pack_rest()
    assert plan.sequences == -(-17 * 64 * 1000 // packing.WINDOW)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else None if i % 2 else "small") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table).groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"),
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r["size"] for r in got)
    assert abs(sum(r["target"] for r in got) - 1.5 * total) < 1e-6
    assert all(r["target"] <= 2 * r["size"] and r["most"] <= 2 and abs(r["taken"] - r["target"]) <= 7 for r in got)


def test_importance_keeps_good_text(spark):
    good = [(i, " ".join(prose(80, i))) for i in range(150)]
    bad = [(i, " ".join(w + " %%%" for w in prose(80, i))) for i in range(150, 200)]
    table = spark.createDataFrame([*good, *bad, (200, None), (201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 200, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in importance.kept_documents(table, labels).collect()}
    assert len(kept & set(range(150))) >= 148 and not kept & set(range(150, 200))


def vectors(spark, count: int):
    points = np.random.default_rng(3).normal(size=(count, 16)).round(3)
    points[1::10] = points[1]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, v array<double>")
    return points, table


def test_graph_search_recall_and_exact_distances(spark):
    points, table = vectors(spark, 1500)
    found = graph_search.neighbours(table, table.where("vec_id % 50 = 0"), 10, rows_per_shard=600).collect()
    hits = 0
    for q in range(0, 1500, 50):
        far = np.sqrt(((points - points[q]) ** 2).sum(1))
        far[q] = np.inf
        mine = [r for r in found if r["query_id"] == q]
        assert len(mine) == 10 and all(abs(r["score"] - far[r["vec_id"]]) < 1e-12 for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(np.lexsort((np.arange(1500), far))[:10].tolist()))
    assert hits >= 0.9 * 300


def test_bit_slices_are_exact(spark):
    points, table = vectors(spark, 900)
    whole = np.floor(points * 256).astype(int)
    table = table.withColumn("v", F.transform("v", lambda x: F.floor(x * 256).cast("double")))
    found = bit_slices.top_k(table, table.where("vec_id % 30 = 0"), 5, rows_per_block=400).collect()
    for q in range(0, 900, 30):
        score = whole @ whole[q]
        score[q] = -10**9
        want = np.lexsort((np.arange(900), -score))[:5]
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [(r["vec_id"], r["score"]) for r in mine] == [(i, score[i]) for i in want]


def test_vectors_of_large_components_and_mixed_lengths(spark):
    rng = np.random.default_rng(5)
    points = [(rng.normal(size=3 + i % 4) * (1e6 if i % 5 == 0 else 1)).round(2) for i in range(200)]
    full = np.array([np.pad(p, (0, 6 - len(p))) for p in points])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    folder = fresh_dir(spark, "vectors")
    table.write.parquet(f"{folder}/embeddings.parquet")
    whole = np.floor(full * 256).astype(np.int64).astype(object)
    found = bit_slices.vector_top_products(spark, folder).collect()
    for q in range(0, 200, 50):
        score = whole @ whole[q]
        best = sorted((i for i in range(200) if i != q), key=lambda i: (-score[i], i))[:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert mine == [(n + 1, i, score[i]) for n, i in enumerate(best)]
    # Shards of few rows: some hold only vectors shorter than the query.
    near = graph_search.neighbours(table.withColumnRenamed("embedding", "v"), table.withColumnRenamed("embedding", "v")
                                   .where("vec_id % 20 = 0"), 3, rows_per_shard=4).collect()
    for r in near:
        far = np.sqrt(((full[r["vec_id"]] - full[r["query_id"]]) ** 2).sum())
        assert abs(r["score"] - far) <= 1e-12 * max(1, far)
    assert len(near) == 30


def test_warc_round_trip(spark, tmp_path):
    html = {1: "x" * 200, 2: "x" * 200, 3: "short", 4: "short", 5: None, 6: "é\r\n\r\nWARC/1.1" * 30, 7: ""}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i} b", h) for i, h in html.items()],
                                  "page_id long, url string, html string").repartition(2)
    rows = {r["page_id"]: r for r in warc.archive_pages(pages, str(tmp_path)).collect()}
    for i, text in html.items():
        payload = (text or "").encode()
        assert rows[i]["payload_bytes"] == len(payload)
        assert rows[i]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert rows[i]["html"] == (None if i == 2 else text or "")
        assert (rows[i]["record_type"], rows[i]["refers_to"]) == (("revisit", 1) if i == 2 else ("response", None))
    for name in tmp_path.glob("records-*.gz"):
        offset, length, _ = (tmp_path / f"{name.name}.idx").read_text().splitlines()[-1].split(" ")
        member = name.read_bytes()[int(offset):int(offset) + int(length)]
        assert gzip.decompress(member).startswith(b"WARC/1.1\r\n")


def test_tagger_on_layouts_it_has_not_seen():
    tagger, right, total = html_text.trained_tagger(), 0, 0
    for html in html_layouts.layouts(150, 77):
        found = html_text.blocks(html)
        if found:
            truth = np.array([html_layouts.MAIN in text for _, text in found])
            plain = [(path, text.replace(html_layouts.MAIN, "")) for path, text in found]
            right += ((tagger.scores([html_text.features(plain)])[0] > 0.5) == truth).sum()
            total += len(found)
    assert right >= 0.97 * total


def test_page_text_of_odd_pages(spark):
    page = ("<html><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>first <b>li</b>ne\n here</p>"
            "<script>var x='<p>no</p>'</script><p>second line of text</article><footer>&copy; me</footer>")
    table = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<<>&#xZZ;")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract(table).collect()}
    assert got[1] == "A & B first line here second line of text" and got[2] == got[3] == ""


def test_end_tag_closes_past_any_number_of_open_elements():
    for outer, seen in (("article", True), ("template", False)):
        found = html_text.blocks(f"<{outer}>" + "<p><b>text<br>" * 300 + f"</{outer}><footer>me</footer>")
        assert found[-1] == (["footer"], "me") and len(found) == (301 if seen else 1)


def test_long_pages_take_time_and_memory_in_proportion():
    start = time.process_time()
    (path, text), = html_text.blocks("<p>" + "<b> </b>" * 32_000 + "end</p>")
    assert text == "end" and path == ["p"] and time.process_time() - start < 2
    lengths = {i: 5 for i in range(100)} | {100: 30_000, 101: 9000}
    groups = list(html_text.batches(lengths))
    assert sorted(i for g in groups for i in g) == list(range(102)) and groups[-2:] == [[101], [100]]


def test_archive_folders_are_found_where_spark_keeps_them(spark, tmp_path):
    assert storage.located(spark, str(tmp_path)) == f"file://{tmp_path}"
    assert storage.located(spark, "s3a://bucket/x") == "s3a://bucket/x"
    assert storage.arrow_uri("s3a://bucket/x") == "s3://bucket/x" and storage.arrow_uri("hdfs://a/b") == "hdfs://a/b"


def test_pipeline_keeps_one_of_each_text_and_packs_it(spark, tmp_path):
    texts = {i: "\n".join(" ".join(prose(30, 50 * i + k)) for k in range(4)) for i in range(80)}
    texts |= {100 + i: texts[i].replace("\n", " ") + " more" for i in range(5)} | {200: None, 201: ""}
    bad = {300 + i: " ".join(w + " %%%" for w in prose(100, 9000 + i)) for i in range(20)}
    rows = [(i, t, "s", i) for i, t in (texts | bad).items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lines_removed long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in [*range(40), *range(300, 320, 2)]], "doc_id long, quality int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = common.read(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = common.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "source", "lines_removed"]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not kept["quality"].keys() & bad.keys() and len(kept["quality"].keys() & set(range(80))) >= 78
    once = kept["near duplicates"]
    assert not once.keys() & set(range(100, 105)) and len(once.keys() & set(range(80))) >= 78
    pieces = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).collect()
    plain = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for r in pieces:
        tokens_in = len(plain.encode(once[r["doc_id"]] or "", add_special_tokens=False).ids) + 1
        assert r["doc_tokens"] == tokens_in and r["n"] in (tokens_in, 2 * tokens_in)


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    points = spark.createDataFrame([], "vec_id long, v array<double>")
    for result in (order_minhash.near_duplicates(none), line_dedup.without_repeated_lines(none), mixing.mix(none),
                   importance.resample(none, labels), packing.packed_sequences(none, vocabulary("word_bpe_49k.json")),
                   tokens.count_tokens(none, vocabulary("byte_bpe_50k.json")), warc.archive_pages(pages, str(tmp_path)),
                   html_text.extract(pages), graph_search.neighbours(points, points, 10), bit_slices.top_k(points, points, 5)):
        assert result.count() == 0
