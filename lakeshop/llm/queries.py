"""The corpus operators over whole tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.llm import alignment, bpe, clusters, jaccard, licences, line_dedup, main_text, mixing, passages, quality, token_store, vector_search
from lakeshop.llm import token_counts as counts
from lakeshop.llm.vocabulary import tokenizer_file
from lakeshop.session import new_run_dir

BYTE_LEVEL, WORD_LEVEL, PIECES = "byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"
DOCUMENT_END = 2


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to a token store, and describe what is read back."""
    path = new_run_dir(spark, "token_store")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    token_store.write_tokens(docs, path, tokenizer_file(BYTE_LEVEL), DOCUMENT_END)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return counts.count_tokens(docs, tokenizer_file(WORD_LEVEL), keep_text=False)


def byte_pair_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and give digests of both."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = tokenizer_file(WORD_LEVEL)
    coded = bpe.decode(bpe.encode(docs, vocabulary, keep_text=False), vocabulary)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether it reads like the trusted ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.judge(docs, model, keep_text=False)


def stated_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document states."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return licences.scan_licences(docs, licences.known_licences(spark))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix by source weights takes of each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of documents that it shares most of its word shingles with."""
    return jaccard.join_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text.extract(pages, main_text.fit(pages))


def unrepeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, or nearly has, already."""
    return line_dedup.drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary group in every document, and how common the linked pairs are."""
    vocabularies, path = (tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES)), new_run_dir(spark, "alignment")
    aligned = alignment.align(spark.read.parquet(f"{sf_dir}/documents.parquet"), *vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest, "links").write.parquet(path)
    scored = alignment.score_links(spark.read.parquet(path), *vocabularies)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def unrepeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur more than once."""
    left = passages.drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every vector, its distance from the centroid, and a digest of the latter."""
    found = clusters.cluster(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
