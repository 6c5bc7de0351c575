"""From raw documents to token ids for training.

STAGES names the steps in order. Each takes what its predecessor kept, and all
but the last return the columns of the documents table. `run` writes the
result of every stage to the shared working folder, so that a lost executor
never sends a later stage back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.llm import bpe, jaccard, line_dedup, mixing, quality
from lakeshop.llm.vocabulary import tokenizer_file
from lakeshop.session import new_run_dir


def number_rows(docs: DataFrame) -> DataFrame:
    """Add _row, which tells all rows apart: doc_id if it does, else a number in order of doc_id, nulls last."""
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").head(1):
        return docs.withColumn("_row", F.col("doc_id"))
    folder = new_run_dir(docs.sparkSession, "rows")
    ordered = docs.withColumn("_place", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_place")
    # Written once, as the numbers may differ each time that they are made.
    ordered.withColumn("_row", F.monotonically_increasing_id()).drop("_place").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the base rules or read unlike the trusted ones."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    judged = quality.judge(docs.select(F.struct("*").alias("row"), F.col("text").alias("text")), model, keep_text=False)
    return judged.where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document has already; documents left without text go.

    Rows with a null or repeated doc_id are documents of their own.
    """
    return line_dedup.drop_repeated_lines(number_rows(docs), "_row").select(*docs.columns).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most of its word shingles.

    Rows with a null or repeated doc_id are documents of their own.
    """
    rows = number_rows(docs)
    firsts = jaccard.join_similar(rows, "_row").where("component_id = _row").select("_row")
    return rows.join(firsts, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text: doc_id, source, n_tokens, ids."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), tokenizer_file("word_bpe_49k.json"), keep_text=False)
    return encoded.select("doc_id", "source", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    folder, docs = new_run_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
