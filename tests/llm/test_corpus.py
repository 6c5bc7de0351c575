"""The corpus operators against brute force, exact round trips and held-out pages, on small made-up rows."""

import collections
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshop.llm import bpe, html_blocks, jaccard, licences, line_dedup, main_text, mixing, quality, token_counts, token_store, vector_search
from lakeshop.llm.components import components
from lakeshop.llm.vocabulary import tokenizer_file
from lakeshop.llm.words import find_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"

# Made up for the tests: odd spacing, special tokens as text, rare characters, ties, and a long text.
ODD = ["", None, " ", "\n", "a", "a \n\n b", "x<|endoftext|> y  <|endoftext|>Z", "I'M Σίσυφος é ́x İ", "a \n\nb   c", "\x1c\x00b", "  lead\n\n\ttrail  \n",
       "日本語 テスト 123 ①", "don't we'll", "the same line\nthe same line\nother", "the same line\nthe same line\nother", "long " * 20_000]


@pytest.fixture(scope="module")
def docs(spark, sf0001):
    own = spark.createDataFrame([(10_000 + i, x, 7) for i, x in enumerate(ODD)], "doc_id long, text string, size int")
    return spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", F.lit(1).alias("size")).union(own)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def empty(docs):
    return docs.where("false")


def test_token_counts_are_those_of_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer_file(WORDS))
    rows = token_counts.count_tokens(docs, tokenizer_file(WORDS)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        i: (len(t.encode()), n := len(library.encode(t, add_special_tokens=False)), n > 2048) for i, t in texts.items()}
    assert token_counts.count_tokens(empty(docs), tokenizer_file(WORDS)).count() == 0


def test_byte_pairs_encode_and_decode_as_the_library(docs, texts):
    library, file = Tokenizer.from_file(tokenizer_file(WORDS)), tokenizer_file(WORDS)
    for r in bpe.decode(bpe.encode(docs, file), file).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_store_round_trip(spark, docs, texts, scratch):
    library, path = Tokenizer.from_file(tokenizer_file(BYTES)), f"{scratch}/store"
    token_store.write_tokens(docs, path, tokenizer_file(BYTES), end=2)
    start = 0
    for r in token_store.read_tokens(spark, path).orderBy("doc_id").collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, zlib.crc32(bytes(r.ids))) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_store.read_document(spark, path, 10_004)[-1] == 2
    assert token_store.read_document(spark, path, -1) is None
    token_store.write_tokens(empty(docs), f"{scratch}/none", tokenizer_file(BYTES), end=2)
    assert token_store.read_tokens(spark, f"{scratch}/none").count() == 0


def test_text_statistics_against_plain_python(docs, texts):
    def plain(text):
        words, seen, again = WORD.findall(text), set(), 0
        for line in filter(WORD.search, text.split("\n")):
            again += line in seen
            seen.add(line)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), again, len(covered)

    model = quality.QualityModel(np.zeros(quality.BUCKETS), 0.0)
    for r in quality.judge(docs, model).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(texts[r.doc_id])
        assert r.kept == (r.n_words >= 50 and 2 * r.n_repeat_words <= r.n_words)


def test_quality_model_tells_held_out_documents_apart(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit(docs, labels.where("doc_id % 2 = 0"))
    rows = quality.judge(docs, model).where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.97
    assert quality.fit(docs, empty(labels)).threshold == -np.inf


def test_similar_documents_against_all_pairs(spark, docs, texts):
    rng = random.Random(5)
    base = [str(rng.random()) for _ in range(60)]
    near = [(20_000 + i, " ".join(w if rng.random() > 0.03 else "changed" for w in base), 0) for i in range(40)]
    rows = jaccard.join_similar(docs.union(spark.createDataFrame(near, docs.schema))).collect()
    sets, group = {}, {}
    for i, text in {**texts, **{i: t for i, t, _ in near}}.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for i in sorted(sets):
        linked = {group[j] for j in group if sets[i] and 100 * len(both := sets[i] & sets[j]) >= 75 * (len(sets[i]) + len(sets[j]) - len(both))}
        group = {j: min({i} | linked) if g in linked else g for j, g in group.items()} | {i: min({i} | linked)}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard.join_similar(empty(docs)).count() == 0


def test_short_similar_texts_always_meet(spark):
    words = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    rows = [(2 * i + more, words(i, 7 + i % 12 + more)) for i in range(600) for more in (0, 1)]
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(99, i) for i in range(60, 80)] + [(200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 60 for i in [*range(60, 80), 99]} | {200: 200}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def edited(rng, line, edits):
    line = bytearray(line)
    for _ in range(edits):
        i = rng.randrange(len(line))
        line[i : i + rng.randrange(2)] = bytes(rng.choices(b"abc ", k=rng.randrange(2)))
    return bytes(line)


def test_near_lines_against_all_pairs():
    rng = random.Random(3)
    lines = []
    for _ in range(20):
        line = bytes(rng.choices(b"abcdefg", k=rng.randrange(40, 60)))
        lines += [line] + [edited(rng, line, rng.randrange(1, 6)) for _ in range(6)]
    lines = list(dict.fromkeys(lines))
    assert line_dedup.repeats(lines).tolist() == [any(distance(a, b) <= 2 for a in lines[:i]) for i, b in enumerate(lines)]


def test_repeated_lines_go_and_first_ones_stay(spark):
    long = "a passage of some length that stands in several documents"
    rows = [(1, f"one\n\n{long}", 5), (2, f"{long}\ntwo\none", 5), (3, f"{long}!", 5), (4, None, None), (5, "", 0), (6, "six\nsix\n", 5), (7, "6", 1), (8, "7", 1)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string, n_chars int"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: f"one\n\n{long}", 2: "two", 3: "", 4: None, 5: "", 6: "six\n", 7: "6", 8: "7"}
    assert found.columns == ["doc_id", "text", "n_chars"]
    assert line_dedup.drop_repeated_lines(found.where("false")).count() == 0


def test_a_document_of_very_many_lines(spark):
    lines = [f"line {i // 2}" if i % 3 else "" for i in range(200_000)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first().text
    seen = set()
    assert found == "\n".join(x for x in lines if not x or not (x in seen or seen.add(x)))


def test_frequent_words_come_from_all_texts(spark):
    texts = spark.range(4_000).select(F.when(F.col("id") < 2_000, "early word").otherwise("late late word").alias("text")).repartition(8)
    table = token_counts.frequent_word_lengths(texts, tokenizer_file(WORDS), words=2, task_words=3)
    data = b"late word early"
    hashes = find_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[2]
    assert table.find(hashes)[0].tolist() == [True, True, False]


def test_long_lines_near_an_earlier_shorter_one_go(spark):
    line = "0123456789abcdefghijklmnopqrstuvwxyzABCDEF"
    rows = [(1, line[:38]), (2, line[:39]), (3, line[:40]), (4, line[:41]), (5, line[1:40])]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: line[:38], 2: line[:39], 3: "", 4: "", 5: line[1:40]}


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (700, 16)))]
    vectors += [(i, vectors[3][1]) for i in range(700, 740)] + [(800, None), (900, [None] * 16), (1000, [float("nan")] * 16), (1100, [float("inf")] * 16), (1200, [])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    found = collections.defaultdict(list)
    for r in vector_search.top_k(df, df.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors[:740]}
    assert found == {q: sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:10] for q in range(0, 740, 100)}
    assert vector_search.top_k(df, df.where("false")).count() == 0


def test_licences_in_any_usual_spelling(spark):
    known = licences.known_licences(spark)
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + licences.MIT.upper()), (2, None), (3, ""), (4, "Text.\n  released under the MIT Licence!\nText"), (5, "MIT"),
            (6, "Licensed under CC BY 4.0"), (7, "All rights reserved."), (8, "Licensed under the Apache License, version 2.0\nLicensed under Creative Commons BY-NC 4.0")]
    found = {r.doc_id: (r.licences, r.whole_text) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id int, text string"), known).collect()}
    assert found == {1: (["MIT"], True), 2: ([], False), 3: ([], False), 4: (["MIT"], False), 5: ([], False), 6: (["CC-BY-4.0"], True), 7: ([], False), 8: (["Apache-2.0", "CC-BY-NC-4.0"], False)}


def test_licence_notices_without_the_word_licence(spark, docs):
    rows = ["Distributed under the GPL v2.", "Released under CC0 1.0.", "This work is dedicated to everyone (ver. 1)", "Under the bridge"]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame([(-i, x) for i, x in enumerate(rows, 1)], "doc_id long, text string"))
    scan = lambda known: {r.doc_id: r.licences for r in licences.scan_licences(texts, licences.known_licences(spark, known)).collect()}
    found, more = scan(licences.KNOWN), scan([*licences.KNOWN, ("PD", "Dedicated to everyone, version 1")])
    assert [found[-i] for i in (1, 2, 3, 4)] == [["GPL-2.0-only"], ["CC0-1.0"], [], []]
    assert more == found | {-3: ["PD"]}


def test_whole_licences_however_they_are_wrapped(spark):
    texts, unbroken = licences.full_texts(), {"BSD-2-Clause", "BSL-1.0", "CC0-1.0", "ISC", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense"}
    wrap = lambda text, width: "\n".join(textwrap.fill(x, width, break_on_hyphens=False, break_long_words=False) for x in re.split(r"\n\s*\n", text))
    rows = [(f"{name} {i}", text) for i, (name, text) in enumerate(texts)]
    rows += [(f"{name} {i} {width}", wrap(text, width)) for i, (name, text) in enumerate(texts + [("MIT", licences.MIT), ("ISC", licences.ISC)]) if name in unbroken for width in (60, 72, 79)]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), licences.known_licences(spark)).collect()
    assert [r.doc_id for r in found if not r.whole_text or r.doc_id.split()[0] not in r.licences] == []
    assert unbroken | {"BSD-3-Clause", "GPL-3.0-only", "LGPL-2.1-only"} <= {r.doc_id.split()[0] for r in found}


def test_mix_comes_near_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("source", F.when(F.col("source") != "src3", F.col("source")))
    rows = mixing.plan_mix(docs).collect()
    size, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and 0 <= r.taken <= 2 * r["size"]
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    full = {}
    while True:
        level = (1.5 * sum(size.values()) - sum(full.values())) / sum(w for s, w in weight.items() if s not in full)
        if not (over := {s: 2 * size[s] for s in size if s not in full and level * weight[s] > 2 * size[s]}):
            break
        full |= over
    assert target == pytest.approx({s: full.get(s, level * weight[s]) for s in size})
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in size)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.count_words(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.plan_mix(empty(docs)).count() == 0


def test_rare_sources_keep_their_share_over_many_shards(spark):
    rare = F.col("doc_id") % 400 == 0
    docs = spark.range(8_000).select(F.col("id").alias("doc_id")).select("doc_id", F.when(rare, "a").otherwise("b").alias("source"), F.when(rare, F.repeat(F.lit("w "), F.lit(20))).otherwise(F.repeat(F.lit("w "), F.lit(50))).alias("text"))
    rows = mixing.plan_mix(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(rows) == 2 and all(abs(r.taken - r.target) <= mixing.BLOCK_WORDS for r in rows)


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 53_000.0, "b": 24_000.0, "c": 23_000.0, "d": 10.0}
    rows = spark.createDataFrame([(1, p, v, s) for s in (7,) for p, v in votes.items()], "g int, party string, votes double, seats long")
    ranked = sorted(((v / (2 * k + 1), p) for p, v in votes.items() for k in range(7)), reverse=True)[:7]
    won = collections.Counter(p for _, p in ranked)
    assert {r.party: r.quota for r in mixing.apportion(rows, "g", "party", "votes", "seats").collect()} == {p: won[p] for p in votes}


def test_main_text_of_marked_pages_and_unknown_frames(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    net = main_text.fit(pages.where("page_id % 2 = 0"))
    rows = main_text.extract(pages.where("page_id % 2 = 1"), net, keep_html=True).collect()
    expected = ["\n".join(text for path, text, _ in html_blocks.blocks(r.html) if "article" in path) for r in rows]
    assert np.mean([r.text == x and r.n_chars == len(x) for r, x in zip(rows, expected)]) > 0.98
    # Made up for the test: a page without <article>, with comments and a notice.
    page = """<body><div class="cookie-notice">We use cookies</div><ul class=menu><li><a href=/>Home</a></ul><div id="content"><h1>Title &amp; more</h1>
              <p>First  <b>bold</b> words<p>Second<script>"</p>"</script></div><div class="comments"><p>Nice read!</p></div></body>"""
    odd = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<!-- only"), (5, "<p")], "page_id int, html string")
    found = {r.page_id: r.text for r in main_text.extract(odd, net).collect()}
    assert found[1] == "Title & more\nFirst bold words\nSecond" and found[2] == found[3] == found[4] == ""
    assert main_text.extract(odd.where("false"), net).count() == 0


def test_main_text_of_pages_that_mark_no_article(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    plain = pages.withColumn("html", F.regexp_replace(F.regexp_replace("html", r"(?i)<(article|main)\b", '<div id="content"'), r"(?i)</(article|main)>", "</div>"))
    rows = main_text.extract(plain, main_text.fit(plain), keep_html=True).collect()
    right = [(own, "div content" in path) for r in rows for (path, text, _), own in ((b, b[1] in r.text.split("\n")) for b in html_blocks.blocks(r.html))]
    assert np.mean([a == b for a, b in right]) > 0.9 and np.mean([a for a, b in right if not b]) < 0.2


def test_training_pages_are_those_that_mark_an_article(spark, monkeypatch):
    pages = spark.range(2_000).select(F.col("id").alias("page_id"), F.when(F.col("id") == 7, "<article>seven</article>").otherwise("<p>other").alias("html"))
    monkeypatch.setattr(main_text, "train", lambda drawn: drawn)
    assert main_text.fit(pages) == ["<article>seven</article>"]
    assert len(main_text.fit(pages.where("page_id <> 7"))) == main_text.TRAINING_PAGES
    # A page whose article lies far into it trains too, by the part around its mark.
    filler = "<p>menu</p>" * 40_000
    long = spark.createDataFrame([(1, f"{filler}<article>far</article>{filler}"), (2, None), (None, "<p>other")], "page_id long, html string")
    (part,) = main_text.fit(long)
    assert "<article>far</article>" in part and len(part) == main_text.TRAINING_CHARACTERS


def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert rows and all(len(r.ids) == 4 * r.n_tokens for r in rows)
    assert os.environ["TOKENIZER_DIR"]


def test_stages_keep_one_row_of_each_text_with_null_and_repeated_ids(spark, sf0001):
    import corpus_pipeline

    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, "a"), (None, "b"), (None, "b"), (1, "c"), (1, "c"), (2, "d"), (2, "e"), (3, "a"), (4, "f")]
    docs = spark.createDataFrame([(i, text(x)) for i, x in rows], "doc_id long, text string")
    for stages in (corpus_pipeline.STAGES[1:3], corpus_pipeline.STAGES[2:3]):
        kept = docs
        for _, stage in stages:
            kept = stage(spark, kept, sf0001)
        found = [(r.doc_id, r.text) for r in kept.collect()]
        assert sorted(found, key=lambda r: r[1]) == [(i, text(x)) for i, x in [(3, "a"), (None, "b"), (1, "c"), (2, "d"), (2, "e"), (4, "f")]]
