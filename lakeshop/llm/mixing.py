"""Mix sources to target weights by apportioning equal blocks of words.

The Sainte-Lague method gives blocks of words to the sources by highest
quotients, as it gives seats to parties. Blocks have BLOCK_WORDS words, or fewer
if the smallest source would get less than SMALLEST_BLOCKS of them. The corpus is dealt into shards, and a
source's words are divided among them by size, with remainders carried over
from shard to shard. Its documents of a shard, laid end to end in seeded order
and gone through twice at most, then yield as many words as the shard was given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 128
SMALLEST_BLOCKS = 16
SHARD_DOCUMENTS = 1_000
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MAX_REPEATS) -> DataFrame:
    """The words wanted of each source: columns source, source_size, target.

    `sizes` has one row a source (source, source_size). Sources in order of
    their names, null last, weigh `weights` in turn, and share `share` times
    all words. None gets more than `most` times its size; the excess goes to
    the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy("ratio", F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("most", most * F.col("source_size")).withColumn("ratio", F.col("most") / F.col("weight"))
    # If all sources before this one are full, the rest share by weight at this level. The highest level is the one that holds.
    full = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = ranked.withColumn("level", (share * F.sum("source_size").over(everything) - full) / rest)
    return levels.withColumn("level", F.max("level").over(everything)).select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def apportion(parties: DataFrame, group: str, party: str, votes: str, seats: str) -> DataFrame:
    """Add column quota: the seats of each party of a group by highest quotients votes / (2 * seats so far + 1).

    `seats` is a column with the group's number of seats. Rounded shares are
    off by half the number of parties at most, so only the quotients about
    them compete.
    """
    whole = Window.partitionBy(group)
    share = F.when(F.sum(votes).over(whole) > 0, F.col(votes) * F.col(seats) / F.sum(votes).over(whole)).otherwise(0)
    near = parties.withColumn("_near", F.round(share).cast("long"))
    near = near.withColumn("_off", F.abs(F.col(seats) - F.sum("_near").over(whole)))
    sure = near.withColumn("_sure", F.greatest(F.lit(0), F.col("_near") - F.col("_off")))
    sure = sure.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    rivals = sure.withColumn("_seat", F.explode_outer(F.expr("if(_near + _off > _sure, sequence(_sure, _near + _off - 1), array())")))
    rank = F.row_number().over(whole.orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") + 1)), F.asc_nulls_last(party)))
    won = rivals.withColumn("_won", (F.col("_seat").isNotNull() & (rank <= F.col("_open"))).cast("long"))
    return won.groupBy(*parties.columns).agg((F.max("_sure") + F.sum("_won")).alias("quota"))


def plan_mix(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """Add size, source_size, target and taken to every document, in place of columns of these names.

    taken is the number of the document's words in the mix, repeats counted:
    from 0 to twice its size. The last document taken of a source and shard is
    taken in part, from its start. The same seed and rows give the same mix.
    """
    shards = docs.count() // SHARD_DOCUMENTS + 1
    docs = docs.drop("size", "source_size", "target", "taken")
    dealt = docs.withColumns({"size": count_words(F.col(text)), "_source": F.col(source), "_shard": F.pmod(F.xxhash64(F.lit(seed), id), F.lit(shards))})
    cells = dealt.groupBy("_shard", F.col("_source").alias("source")).agg(F.sum("size").alias("cell_size"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")))
    # Blocks small enough for the smallest source to get its share in whole ones.
    corpus = Window.partitionBy("_corpus")
    least = F.min(F.when(F.col("target") > 0, F.col("target"))).over(corpus)
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(least / SMALLEST_BLOCKS))).cast("long")
    voters = targets.withColumn("_corpus", F.lit(0)).withColumn("_block", block).withColumn("_seats", F.round(F.sum("target").over(corpus) / F.col("_block")).cast("long"))
    blocks = apportion(voters, "_corpus", "source", "target", "_seats")
    given = blocks.select(F.col("source").alias("_of"), "source_size", "target", F.least(F.col("_block") * F.col("quota"), MAX_REPEATS * F.col("source_size")).cast("decimal(19,0)").alias("_given"))
    cells = cells.join(given, F.col("source").eqNullSafe(F.col("_of")))
    # Rounded sums, not rounded shares: all shards of a source together get just what it was given.
    cells = cells.withColumn("_end", F.sum("cell_size").over(Window.partitionBy("source").orderBy("_shard")))
    words = F.expr("coalesce(_given * _end div nullif(source_size, 0) - _given * (_end - cell_size) div nullif(source_size, 0), 0)")
    quotas = cells.select(F.col("_shard").alias("_in"), "_of", "cell_size", "source_size", "target", words.alias("_words"))

    laid = Window.partitionBy("_shard", "_source").orderBy(F.xxhash64(F.lit(seed + 1), id), id).rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_before", F.coalesce(F.sum("size").over(laid), F.lit(0)))
    joined = placed.join(quotas, (F.col("_shard") == F.col("_in")) & F.col("_source").eqNullSafe(F.col("_of")))
    passes = [F.greatest(F.lit(0), F.least("size", F.col("_words") - F.col("_before") - k * F.col("cell_size"))) for k in range(MAX_REPEATS)]
    return joined.withColumn("taken", sum(passes[1:], passes[0])).drop("_source", "_shard", "_before", "_in", "_of", "cell_size", "_words")


def first_words(text: Column, words: Column) -> Column:
    """A text's beginning up to the end of its nth word."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    pieces = F.split(spaced, " ")
    filled = F.filter(F.transform(pieces, lambda x, i: F.when(x != "", i + 1)), lambda i: i.isNotNull())
    return F.substring(text, F.lit(1), F.length(F.call_function("substring_index", spaced, F.lit(" "), F.element_at(filled, words.cast("int")))))


def mix_sources(docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """The mixed corpus, with the columns of `docs`: a row for each time that a document is taken.

    A document taken in part keeps its first words; one not taken goes.
    """
    rows = docs.select(*dict.fromkeys([id, source, text]), F.struct("*").alias("_row"))
    planned = plan_mix(rows, id, source, text, seed)
    times = F.filter(F.array(F.least("size", "taken"), F.col("taken") - F.col("size")), lambda n: n > 0)
    copies = planned.withColumn("_words", F.explode(times))
    cut = F.when(F.col("_words") == F.col("size"), F.col(text)).otherwise(first_words(F.col(text), F.col("_words")))
    return copies.select(*(cut.alias(c) if c == text else F.col("_row")[c].alias(c) for c in docs.columns))
