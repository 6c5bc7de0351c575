"""Removal of lines that repeat, exactly or within a small edit distance.

Lines within MAX_EDITS of each other are found by segments. A line is split
into MAX_EDITS + 1 segments, of which the edits leave one intact. So every line
is looked up by the substrings that could be such a segment of a line of its
own length or somewhat less. Lines that share a segment form a family, in
which candidates are verified by a banded, bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.components import components
from lakeshop.llm.words import hash_spans, mix, slices
from lakeshop.session import new_run_dir

MAX_EDITS = 2
MIN_BYTES = 40
BUCKET_BYTES = 1 << 22
TILE_LINES = 20_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def find_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every line that holds a word: its text's row, its number in the text, its start and its bytes."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:] = data == 10
    cut[offsets] = True
    starts = np.flatnonzero(cut[:-1])
    if not len(starts):
        return starts, starts, starts, starts
    rows = np.searchsorted(offsets, starts, "right") - 1
    sizes = np.diff(starts, append=len(data))
    sizes -= data[starts + sizes - 1] == 10
    number = np.arange(len(starts)) - np.searchsorted(starts, offsets[rows])
    inside = (data != 32) & ((data < 9) | (data > 13))
    worded = np.add.reduceat(inside.astype(np.int64), starts) > 0
    return rows[worded], number[worded], starts[worded], sizes[worded]


class Substrings:
    """Hashes of any substrings of some bytes, in constant time each."""

    def __init__(self, data: np.ndarray):
        powers, self.back = (np.full(len(data) + 1, x, np.uint64) for x in (_BASE, _INVERSE))
        for x in (powers, self.back):
            x[0] = 1
            np.cumprod(x, out=x)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def hash(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return mix((self.sums[starts + sizes] - self.sums[starts]) * self.back[starts])


def segments(length: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of segment i of lines of some lengths; the last ones take what doesn't divide evenly."""
    size, longer = length // (MAX_EDITS + 1), length % (MAX_EDITS + 1)
    first_long = MAX_EDITS + 1 - longer
    return i * size + np.maximum(0, i - first_long), size + (i >= first_long)


def probes() -> Iterator[tuple[int, int, int]]:
    """What to look up: the other line is shorter by `less`, its segment i, shifted by `shift`.

    Of the shifts that at most MAX_EDITS edits allow, those are left out that
    would need too many edits before or after the segment.
    """
    for less in range(MAX_EDITS + 1):
        for i in range(MAX_EDITS + 1):
            for shift in range(max(-i, less - (MAX_EDITS - i)), min(i, less + (MAX_EDITS - i)) + 1):
                yield less, i, shift


def line_keys(hashes: Substrings, starts: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For all lines at once: one key for each of their segments, then one for each probe.

    Two lines within MAX_EDITS share a key. A probe that doesn't fit in its line gives no key (0).
    """
    salt = lambda length, i: mix(length.astype(np.uint64) * np.uint64(MAX_EDITS + 1) + np.uint64(i))
    for i in range(MAX_EDITS + 1):
        begin, size = segments(sizes, i)
        yield hashes.hash(starts + begin, size) ^ salt(sizes, i)
    for less, i, shift in probes():
        if less or shift:
            begin, size = segments(sizes - less, i)
            fits = (begin + shift >= 0) & (begin + shift + size <= sizes)
            yield np.where(fits, hashes.hash(starts + np.where(fits, begin + shift, 0), size) ^ salt(sizes - less, i), np.uint64(0))


def within(a: bytes, b: bytes, most: int = MAX_EDITS) -> bool:
    """Whether at most `most` bytes need to be inserted, deleted or replaced.

    Bit d of `reached` says whether the first k bytes of a can turn into the
    first k + d - most of b by the edits so far: one word for the whole band.
    """
    if abs(len(a) - len(b)) > most:
        return False
    same = min(len(a), len(b))
    if a[:same] != b[:same]:
        x, y = np.frombuffer(a, np.uint8, same), np.frombuffer(b, np.uint8, same)
        same = int(np.argmax(x != y))
    a, b = a[same:], b[same:]
    goal, band = most + len(b) - len(a), (1 << (2 * most + 1)) - 1
    reached = [sum(1 << (most + d) for d in range(e + 1)) for e in range(most + 1)]
    for k, byte in enumerate(a):
        equal = 0
        for d in range(2 * most + 1):
            j = k + d - most
            if 0 <= j < len(b) and b[j] == byte:
                equal |= 1 << d
        before = reached
        reached = [before[0] & equal]
        for e in range(1, most + 1):
            # Match, replace, delete from a; then insert bytes of b.
            now = (before[e] & equal) | before[e - 1] | (before[e - 1] >> 1)
            reached.append((now | (reached[e - 1] << 1)) & band)
        if not reached[-1]:
            return False
    return bool(reached[most] >> goal & 1)


def repeats(lines: list[bytes]) -> np.ndarray:
    """Which of some different lines, in order, are within MAX_EDITS of an earlier one."""
    sizes = np.array([len(x) for x in lines], np.int64)
    starts = np.cumsum(sizes) - sizes
    keys = np.stack(list(line_keys(Substrings(np.frombuffer(b"".join(lines), np.uint8)), starts, sizes)), axis=1)
    own, asked = keys[:, : MAX_EDITS + 1].tolist(), keys.tolist()
    known, waiting, out = defaultdict(list), defaultdict(list), np.zeros(len(lines), bool)
    for n, line in enumerate(lines):
        tried = set()
        for found in (known[k] for k in asked[n] if k in known), (waiting[k] for k in own[n] if k in waiting):
            for m in (m for group in found for m in group):
                if m not in tried:
                    tried.add(m)
                    if within(lines[m], line):
                        out[n] = True
                        break
            if out[n]:
                break
        for k in own[n]:
            known[k].append(n)
        for k in asked[n][MAX_EDITS + 1 :]:
            if k:
                waiting[k].append(n)
    return out


def _packed_keys(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The keys of all lines of a run of texts that are long or may be near a long one, with the lines' hashes, packed by range of keys."""
    for batch in batches:
        for _, data, offsets in slices(batch.column(0)):
            _, _, starts, sizes = find_lines(data, offsets)
            long = sizes >= MIN_BYTES - MAX_EDITS
            starts, sizes = starts[long], sizes[long]
            if not len(starts):
                continue
            hashes = Substrings(data)
            lines, first = np.unique(hash_spans(data, starts, sizes), return_index=True)
            keys = np.concatenate(list(line_keys(hashes, starts[first], sizes[first])))
            lines = np.tile(lines, len(keys) // len(lines))[keys != 0]
            keys = keys[keys != 0]
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                row = [int(bucket[part[0]]), keys[part].tobytes(), lines[part].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["bucket", "keys", "lines"])


def _meetings(key: tuple, table: pa.Table) -> pa.Table:
    """For the keys of a bucket that several lines have, each line with the least of them."""
    keys, lines = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(c)]) for c, kind in (("keys", np.uint64), ("lines", np.int64)))
    order = np.lexsort([lines, keys])
    keys, lines = keys[order], lines[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    least = np.repeat(lines[begins], np.diff(begins, append=len(keys)))
    pairs = np.unique(np.stack([lines, least])[:, lines != least], axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def _all_lines(batches: Iterator[pa.RecordBatch], content: bool) -> Iterator[pa.RecordBatch]:
    """A row for each line with a word: its document, number and hash, and its content if asked for."""
    for batch in batches:
        for first, data, offsets in slices(batch.column(1)):
            rows, number, starts, sizes = find_lines(data, offsets)
            hashes = pa.array(hash_spans(data, starts, sizes).view(np.int64))
            arrays, names = [batch.column(0).take(pa.array(first + rows)), pa.array(number), hashes], ["id", "number", "line"]
            if content:
                raw = data.tobytes()
                arrays.append(pa.array([raw[s : s + n] for s, n in zip(starts.tolist(), sizes.tolist())], pa.binary()))
                names.append("content")
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def _verified(key: tuple, table: pa.Table) -> pa.Table:
    """The long lines of a family, or part of it, that nearly repeat an earlier one."""
    table = table.sort_by([("first_id", "ascending"), ("first_number", "ascending"), ("line", "ascending")])
    table = table.take(np.sort(np.unique(table.column("line").to_numpy(), return_index=True)[1]))  # documents may be repeated
    contents = [x.as_py() for x in table.column("content")]
    gone = repeats(contents) & (np.array([len(x) for x in contents]) >= MIN_BYTES)
    return pa.table({"line": table.column("line").filter(pa.array(gone))})


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated lines, with the columns of `docs`.

    A line goes if the same line occurs earlier: in a document with a smaller
    id, or further up in the same one. A line of MIN_BYTES or more also goes if
    an earlier line is at most MAX_EDITS single-byte edits away. Lines without
    a word stay. A document that loses all its lines stays, with an empty
    text; null and empty texts are left as they are. n_chars, if there, is set
    anew. Documents with equal ids must be equal.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "line_dedup")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.length("text") > 0)
    kind = docs.schema[id].dataType.simpleString()
    texts.mapInArrow(lambda x: _all_lines(x, False), f"id {kind}, number long, line long").write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    firsts = lines.groupBy("line").agg(F.min(F.struct("id", "number")).alias("first"))

    keys = MAX_EDITS + 1 + sum(1 for _ in probes())
    buckets = lines.count() * keys * 16 // BUCKET_BYTES + 1
    packed = texts.select("text").mapInArrow(lambda x: _packed_keys(x, buckets), "bucket long, keys binary, lines binary")
    edges = packed.groupBy("bucket").applyInArrow(_meetings, "a long, b long")
    families = components(edges).select(F.col("node").alias("line"), F.col("component").alias("family"))

    # A family too large for one task is cut into tiles; each pair of tiles is verified by a task of its own.
    tiles = families.groupBy("family").agg(F.ceil(F.count("*") / TILE_LINES).alias("tiles"))
    tile, none = F.pmod("line", F.col("tiles")), F.lit(0).cast("long")
    pairs = F.transform(F.sequence(none, F.col("tiles") - 1), lambda i: F.struct(F.least(i, tile).alias("i"), F.greatest(i, tile).alias("j")))
    pairs = F.filter(pairs, lambda p: (p.i < p.j) | (F.col("tiles") == 1))
    members = families.join(tiles, "family").join(firsts, "line").select("line", "first", "family", F.explode(pairs).alias("pair"))
    contents = texts.mapInArrow(lambda x: _all_lines(x, True), f"id {kind}, number long, line long, content binary")
    placed = contents.select(F.struct("id", "number").alias("first"), "line", "content")
    near = members.join(placed, ["line", "first"]).select("family", "pair", "line", F.col("first.id").alias("first_id"), F.col("first.number").alias("first_number"), "content")
    repeated = near.groupBy("family", "pair").applyInArrow(_verified, "line long").distinct()

    kept = firsts.join(repeated, "line", "left_anti").select(F.col("line").alias("kept"), "first")
    gone = lines.join(kept, (F.col("line") == F.col("kept")) & F.struct("id", "number").eqNullSafe(F.col("first")), "left_anti")
    # The rows travel in one column, so that no name of theirs can clash.
    numbers = gone.groupBy("id").agg(F.collect_set("number").alias("gone"))
    rows = docs.select(F.col(id).alias("id"), F.struct("*").alias("row")).join(numbers, "id", "left")
    old = F.col("row").getField(text)
    # The numbers left are found by hashing, so the cost grows with the lines of a document, not with their square.
    split = rows.select("row", "gone", F.when(F.col("gone").isNotNull(), F.split(old, "\n")).alias("lines"))
    numbers_left = F.array_except(F.sequence(F.lit(0).cast("long"), F.size("lines").cast("long") - 1), "gone")
    left = F.array_join(F.transform(numbers_left, lambda i: F.get("lines", i.cast("int"))), "\n")
    cut = split.select("row", F.when(F.col("gone").isNull(), old).otherwise(left).alias("text"))
    new = {text: F.col("text")} | ({"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return cut.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))
