"""Exact n-gram Jaccard join by T-occurrence search.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least 0.75. Texts with equal sets are one class from the start, known by
a 64-bit signature. The others are found in three steps, none of which can
lose a link (but for clashes of 64-bit hashes):

1. Occurrences. Half of all shingles, chosen by hash, are counted over the
   distinct sets. A linked set misses at most a quarter of its shingles in its
   partner, so sets with more unshared ones are out: most of the corpus. A set
   with so few shingles in this half that a partner may lack them all is
   counted in the other half too. Two such sets have a shingle in common in
   one of the halves.
2. Families. The remaining sets are keyed by their rarest shared shingles, as
   many as make sure that partners have a key in common. Sets connected by
   keys form a family; passages that many documents share are not rare and
   connect nothing.
3. Search. Within a family, each set looks for partners in inverted lists. A
   partner must occur in T of the set's lists. The short lists are merged and
   counted, the long ones only probed for what can still reach T.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.components import components
from lakeshop.llm.words import add_from_text, find_words, hash_shingles, lower_ascii, mix, slices
from lakeshop.session import new_run_dir

# Similarity 3/4: a linked set shares 3/4 of its shingles at least, and two sets 3/7 of the sum of their sizes.
BUCKET_SHINGLES = 1 << 20
TILE_SETS = 4_000
SAMPLED = np.uint64(1 << 63)
LONG_LISTS = 0.5


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted set of shingle hashes of each text, A-Z in lower case."""
    _, _, words, before = find_words(lower_ascii(data), offsets)
    return [np.unique(hash_shingles(words[a:b])) for a, b in zip(before[:-1], before[1:])]


def signature(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set, as a signed integer."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def add_signatures(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add n_shingles and set_id, the signature of a text's shingles; null for texts without words."""

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        sets = shingle_sets(data, offsets)
        return [np.array([len(x) for x in sets], np.int64), pa.array([signature(x) if len(x) else None for x in sets], pa.int64())]

    return add_from_text(docs, text, "n_shingles long, set_id long", work, keep_text)


def _spans(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers starts[i], starts[i] + 1, ... of each span, counts[i] of them, in a row."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())


def _sampled_shingles(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """The sampled shingles of every distinct set of a run of texts, packed by range of hashes.

    Sets that may share none of them with a partner give their other shingles
    as well, in buckets of their own. A row holds, for one bucket, the sets'
    ids, sizes and numbers of shingles in this half of the hashes, how many of
    those are in the bucket, and these one after another.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slices(batch.column(0), 1 << 23):
                sets = {signature(x): x for x in shingle_sets(data, offsets) if len(x)}
                if not sets:
                    continue
                ids, sizes = np.array(list(sets), np.int64), np.array([len(x) for x in sets.values()], np.int64)
                halves = [np.split(x, [np.searchsorted(x, SAMPLED)]) for x in sets.values()]
                few = np.flatnonzero(np.array([len(x) for x, _ in halves]) <= sizes // 4)
                chosen, of = [x for x, _ in halves] + [halves[i][1] for i in few], np.concatenate([np.arange(len(sets)), few])
                hashes, sampled = np.concatenate(chosen), np.array([len(x) for x in chosen], np.int64)
                info = np.stack([ids[of], sizes[of], sampled])
                owner = np.repeat(np.arange(len(of)), sampled)
                bucket = (hashes >> np.uint64(31)).astype(np.int64) * buckets >> 32
                order = np.argsort(bucket, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                    if len(part):
                        owners, counts = np.unique(owner[part], return_counts=True)
                        row = [int(bucket[part[0]]), *(x[owners].tobytes() for x in info), counts.astype(np.int32).tobytes(), hashes[part].tobytes()]
                        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["bucket", "sets", "sizes", "sampled", "counts", "hashes"])

    return docs.select(text).mapInArrow(run, "bucket long, sets binary, sizes binary, sampled binary, counts binary, hashes binary")


def _shared(key: tuple, table: pa.Table) -> pa.Table:
    """The shingles of a bucket that two sets or more have, with the number of these sets, packed by range of set ids."""
    column = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])
    sets, counts, hashes = column("sets", np.int64), column("counts", np.int32).astype(np.int64), column("hashes", np.uint64)
    _, first = np.unique(sets, return_index=True)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])[first]
    hashes, owner = hashes[_spans(counts[first], starts)], np.repeat(first, counts[first])
    _, place, often = np.unique(hashes, return_inverse=True, return_counts=True)
    kept = often[place] > 1
    owner, hashes, often = owner[kept], hashes[kept], often[place][kept]
    part = sets.view(np.uint64)[owner] >> np.uint64(32)
    part = (part * np.uint64(table.column("buckets")[0].as_py()) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    rows = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
    columns = [sets[owner], column("sizes", np.int64)[owner], column("sampled", np.int64)[owner], hashes, often]
    return pa.table([pa.array([int(part[r[0]]) for r in rows], pa.int64()), *(pa.array([x[r].tobytes() for r in rows], pa.binary()) for x in columns)], names=["part", "sets", "sizes", "sampled", "hashes", "often"])


def _keys(key: tuple, table: pa.Table) -> pa.Table:
    """The keys of the sets of one part that may have partners: their rarest shared shingles."""
    sets, sizes, sampled, hashes, often = (np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column(c)]) for c in ("sets", "sizes", "sampled", "hashes", "often"))
    # The halves of the hashes are told apart by sign, and a set has keys of its own in each.
    order = np.lexsort([hashes, often, hashes < 0, sets])
    sets, sizes, sampled, hashes = sets[order], sizes[order], sampled[order], hashes[order]
    begins = np.flatnonzero(np.concatenate([[True], (sets[1:] != sets[:-1]) | ((hashes[1:] < 0) != (hashes[:-1] < 0))]))
    found = np.diff(begins, append=len(sets))
    # Of a set's shingles in one half, a partner lacks `spare` at most, so one of any spare + 1 is shared with it.
    spare = sizes[begins] // 4 - (sampled[begins] - found)
    rarest = np.arange(len(sets)) - np.repeat(begins, found) <= np.repeat(spare, found)
    return pa.table({"set_id": sets[rarest], "key": hashes[rarest]})


def _families(keys: DataFrame) -> DataFrame:
    """Sets that may have partners, with their family: columns set_id, family."""
    leaders = keys.groupBy("key").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader < last")
    edges = keys.join(leaders, "key").where("set_id <> leader").select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
    return components(edges.distinct()).select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def link(sets: list[np.ndarray]) -> np.ndarray:
    """For each of some sorted sets, the number of a set that stands for all that it is linked with, directly or not."""
    size = np.array([len(x) for x in sets])
    order = np.argsort(size, kind="stable")
    size, root = size[order], np.arange(len(sets))
    flat = np.concatenate([sets[i] for i in order])
    values, term = np.unique(flat, return_inverse=True)
    by_term = np.argsort(term, kind="stable")
    lists = np.repeat(np.arange(len(sets)), size)[by_term]
    begin = np.searchsorted(term[by_term], np.arange(len(values) + 1))
    first = np.concatenate([[0], np.cumsum(size)])

    for x in range(1, len(sets)):
        least = int(np.searchsorted(size[:x], -(-3 * size[x] // 4)))
        if least == x:
            continue
        terms = term[first[x] : first[x + 1]]
        length = begin[terms + 1] - begin[terms]
        terms = terms[np.argsort(length, kind="stable")]
        need = -(-3 * (size[x] + size[least:x]) // 7)
        long = int(LONG_LISTS * need[0])
        short = terms[: len(terms) - long]
        met = lists[_spans(begin[short + 1] - begin[short], begin[short])]
        count = np.bincount(met[(met >= least) & (met < x)] - least, minlength=x - least)
        maybe = np.flatnonzero(count >= need - long)
        maybe = maybe[root[maybe + least] != root[x]]
        count = count[maybe]
        for i, t in enumerate(terms[len(terms) - long :]):
            if not len(maybe):
                break
            own = lists[begin[t] : begin[t + 1]]
            at = np.minimum(np.searchsorted(own, maybe + least), len(own) - 1)
            count = count + (own[at] == maybe + least)
            alive = count + (long - 1 - i) >= need[maybe]
            if not alive.all():
                maybe, count = maybe[alive], count[alive]
        for other in np.unique(root[maybe + least]):
            root[root == other] = root[x]
    out = np.empty(len(sets), np.int64)
    out[order] = order[root]
    return out


def _search(key: tuple, table: pa.Table) -> pa.Table:
    """The links of one family or part of it: each set with the one that stands for it."""
    wanted, sets, ids = table.column("set_id").to_numpy(), [], []
    row = 0
    for chunk in table.column("text").chunks:
        for _, data, offsets in slices(chunk):
            for found in shingle_sets(data, offsets):
                if len(found) and signature(found) == wanted[row]:
                    sets.append(found)
                    ids.append(wanted[row])
                row += 1
    ids = np.array(ids, np.int64)
    return pa.table({"a": ids, "b": ids[link(sets)] if len(sets) > 1 else ids})


def join_similar(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with n_shingles and component_id, the smallest id that it reaches by links.

    Texts without words have no shingles and link with nothing. Documents with
    equal ids each get a row. Columns: the id, n_shingles, component_id.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "jaccard")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    add_signatures(texts).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    classes = signed.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("size"))
    total = classes.agg(F.sum("size")).first()[0] or 0

    buckets = total // 2 // BUCKET_SHINGLES + 1
    packed = _sampled_shingles(texts, "text", buckets).withColumn("buckets", F.lit(buckets))
    shared = packed.groupBy("bucket").applyInArrow(_shared, "part long, sets binary, sizes binary, sampled binary, hashes binary, often binary")
    keys = shared.groupBy("part").applyInArrow(_keys, "set_id long, key long")
    keys.write.parquet(f"{folder}/keys")
    families = _families(spark.read.parquet(f"{folder}/keys"))

    # A family too large for one task is cut into tiles; each pair of tiles is searched by a task of its own.
    tiles = families.groupBy("family").agg(F.ceil(F.count("*") / TILE_SETS).alias("tiles"))
    tile, one = F.pmod("set_id", F.col("tiles")), F.lit(0).cast("long")
    pairs = F.transform(F.sequence(one, F.col("tiles") - 1), lambda i: F.struct(F.least(i, tile).alias("i"), F.greatest(i, tile).alias("j")))
    pairs = F.filter(pairs, lambda p: (p.i < p.j) | (F.col("tiles") == 1))
    members = families.join(tiles, "family").join(classes, "set_id").select("set_id", F.col("first_id").alias("id"), "family", F.explode(pairs).alias("pair"))
    found = texts.join(members, "id").groupBy("family", "pair").applyInArrow(_search, "a long, b long").where("a <> b")
    linked = components(found).select(F.col("node").alias("set_id"), "component")

    groups = classes.join(linked, "set_id", "left").select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "component").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
