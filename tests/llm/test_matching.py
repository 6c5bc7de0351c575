"""Token alignment, repeated passages and clusters against brute force, and texts that a weak hash confuses, on small made-up rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeshop.llm import alignment, bpe, clusters, jaccard, line_dedup, mixing, passages, quality, token_counts, token_store
from lakeshop.llm.vocabulary import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Made up for the tests: white space of all kinds, special tokens as text, a text that no piece spells, and a long one.
ODD = [None, "", " ", "  ", "a\r\n b\x0b", "x<|endoftext|>y", "</s> <unk> b", "a▁b", "\n\nq\t\tb  ", "ﬁ é　\xa0 z", "a\x00b", "日本語 ①", "word " * 5_000]


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def aligned_by_hand(text, byte_level, pieces):
    """Groups and links of one text by its two lists of token ends."""
    sides, ids = (alignment.byte_level_side(tokenizer_file(A)), alignment.piece_side(tokenizer_file(B))), ([], [])
    if text:
        ids = byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    spelt = [[s.entries[i] for i in x] for s, x in zip(sides, ids)]
    if any(b"".join(x) != (" " + (text or "")).encode() for x in spelt):
        return 0, 0, "", []
    ends = [np.cumsum([len(e) for e in x]).tolist() for x in spelt]
    last, groups, links = (0, 0), [], []
    for end in sorted(set(ends[0]) & set(ends[1])):
        now = tuple(e.index(end) + 1 for e in ends)
        groups.append("|".join(",".join(map(str, x[a:b])) for x, a, b in zip(ids, last, now)))
        links.append((ids[0][now[0] - 1], ids[1][now[1] - 1]))
        last = now
    return len(ids[0]), len(ids[1]), ";".join(groups), links


def test_alignment_against_token_ends(spark, sf0001, scratch):
    files = tokenizer_file(A), tokenizer_file(B)
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").limit(60).collect()]
    texts += [(None if i % 2 else 1, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, links int")
    alignment.align(docs, *files).write.parquet(scratch + "/aligned")
    found = alignment.score_links(spark.read.parquet(scratch + "/aligned"), *files)

    library, model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    by_hand = [(i, *aligned_by_hand(t, library, model)) for i, t in texts]
    counts, most = collections.Counter(x for *_, links in by_hand for x in links), collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    wanted = [(i, a, b, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for i, a, b, groups, links in by_hand]
    assert sorted_rows(found) == sorted(wanted, key=repr)
    assert alignment.align(docs.where("false"), *files).count() == 0


def without_repeated(rows, window):
    words, seen = [WORD.findall(t or "") for _, t in rows], collections.defaultdict(list)
    for k, x in enumerate(words):
        for i in range(len(x) - window + 1):
            seen[tuple(x[i : i + window])].append((k, i))
    gone = [set() for _ in rows]
    for places in seen.values():
        for k, i in places if len(places) > 1 else []:
            gone[k].update(range(i, i + window))
    return sorted(((i, len(x), len(g), " ".join(w for j, w in enumerate(x) if j not in g)) for (i, _), x, g in zip(rows, words, gone)), key=repr)


@pytest.mark.parametrize("window", [21, 35])
def test_repeated_passages_against_all_windows(spark, monkeypatch, window):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 3_000)
    monkeypatch.setattr(passages, "BUCKET_HASHES", 200)
    rng = random.Random(window)
    words = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]
    shared = [words(rng.randrange(20, 90)) for _ in range(20)]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(sum((words(rng.randrange(50)) + rng.choice(shared)[rng.randrange(30) :] for _ in range(rng.randrange(4))), []))) for i in range(120)]
    rows += [(None, None), (None, "x " * 200), (7, ""), (7, " ".join(shared[0])), (8, "é " * (window - 1)), (9, "é " * window + " b")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, chunk int").repartition(3)
    assert sorted_rows(passages.drop_repeated_passages(docs, window)) == without_repeated(rows, window)
    assert passages.drop_repeated_passages(docs.where("false"), window).count() == 0


def test_two_places_meet_the_cover_together():
    assert all(any((i + d) % passages.PERIOD in passages.COVER and (j + d) % passages.PERIOD in passages.COVER for d in range(passages.PERIOD))
               for i in range(passages.PERIOD) for j in range(passages.PERIOD))


def test_clusters_against_plain_k_means(spark):
    rng = np.random.default_rng(3)
    rows = [(i if i % 50 else None, rng.normal(size=5).round(1).tolist()) for i in range(400)]
    odd = [(1, None), (2, []), (3, [1.0] * 4), (4, [1.0, 2.0, None, 4.0, 5.0]), (5, [1.0, 2.0, float("nan"), 4.0, 5.0]), (6, [float("inf")] * 5)]
    vectors = spark.createDataFrame(rows + rows[:20] + odd, "vec_id long, embedding array<double>").repartition(3)
    kept = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows + rows[:20]]
    order = sorted(kept, key=lambda r: ("z" if r[0] is None else hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    centroids, points = [v for _, v in order[:9]], np.stack([v for _, v in kept])
    for turn in range(4):
        far = np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        nearest = far.argmin(axis=1)
        if turn < 3:
            centroids = [points[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else old for c, old in enumerate(centroids)]
    least = far.min(axis=1)
    wanted = [(i, int(c), int(d), int(least[nearest == c].sum()), int(least.sum()), centroids[c].tolist()) for (i, _), c, d in zip(kept, nearest, least)]
    assert sorted_rows(clusters.cluster(vectors, 9, 3, 5)) == sorted(wanted, key=repr)
    assert clusters.cluster(vectors.where("false")).count() == 0
    assert clusters.cluster(vectors.where("vec_id = 7"), 9, 3, 5).first().distance == 0


def test_texts_of_two_letters_are_told_apart(spark, scratch):
    """Two words that are equal for every hash by powers modulo 2^64: the Thue-Morse sequence and its complement."""
    bits = [bin(i).count("1") % 2 for i in range(2_048)]
    one, two = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    docs = spark.createDataFrame([(1, one), (2, two)], "doc_id long, text string")
    assert [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [one, two]
    assert [r.component_id for r in jaccard.join_similar(docs).orderBy("doc_id").collect()] == [1, 2]
    words, whole = tokenizer_file("word_bpe_49k.json"), lambda file, t: Tokenizer.from_file(tokenizer_file(file)).encode(t, add_special_tokens=False).ids
    ids = [whole("word_bpe_49k.json", t) for t in (one, two)]
    assert [r.n_tokens for r in token_counts.count_tokens(docs, words).orderBy("doc_id").collect()] == list(map(len, ids))
    assert [np.frombuffer(bytes(r.ids), "<u4").tolist() for r in bpe.encode(docs, words).orderBy("doc_id").collect()] == ids
    token_store.write_tokens(docs, f"{scratch}/store", tokenizer_file(A), end=2)
    assert [token_store.read_document(spark, f"{scratch}/store", i) for i in (1, 2)] == [whole(A, t) + [2] for t in (one, two)]
    both = quality.judge(spark.createDataFrame([(1, f"{one}\n{two}")], docs.schema), quality.fit(docs, docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))).first()
    assert both.n_dup_lines == 0 and both.n_repeat_words == 0


@pytest.mark.parametrize("sizes", [{"a": 100_000, "b": 20}, {"a": 5, "b": 4, "c": 3}, {f"s{i}": 20 + i % 7 for i in range(300)}])
def test_small_sources_get_their_share(spark, sizes):
    rows = [(k, s, "w " * min(50, n - i)) for k, (s, n, i) in enumerate((s, n, i) for s, n in sizes.items() for i in range(0, n, 50))]
    planned = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    found = planned.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert len(found) == len(sizes)
    for r in found:
        assert abs(r.taken - r.target) <= max(2, r.target / 16), r


def test_line_dedup_keeps_columns_of_any_name(spark):
    rows = [(1, "one line\nanother line", "x", 7, 3), (2, "a third line\none line", None, None, 4), (None, None, "z", 1, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _gone int, id int")
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted_rows(found) == sorted([rows[0], (2, "a third line", None, None, 4), rows[2]], key=repr)
