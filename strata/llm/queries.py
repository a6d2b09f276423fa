"""The corpus operators with production parameters, each over a whole table of a folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (divergence, line_dedup, mixing, packing, page_text, passages, quality, shingle_join, token_counts, vector_dedup,
                        vector_search, warc)
from strata.session import checkpoint_dir

CONTEXT_TOKENS = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(file: str) -> str:
    """A tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of a small model; counts are cached by folder."""
    cache = f"{checkpoint_dir(spark)}/token_counts/{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their runs of four words."""
    return shingle_join.jaccard_components(table(spark, folder, "documents"), width=4, threshold=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, estimated quality and verdict of every document."""
    judged = quality.judge_quality(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def source_order(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in an order that mixes sources by the square root of their size."""
    return mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "source"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that a document shares with another."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = page_text.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth id, among all vectors."""
    found = vector_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)
    return found.select("query_id", "rank", "vec_id", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with a checksum of each piece's tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), length=4096, end_id=2)
    return packing.piece_checksum(pieces)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all documents that repeat an earlier line, and that line."""
    return line_dedup.repeated_lines(table(spark, folder, "documents")).drop("key")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and record type of every page, read back from archives written to the shared folder."""
    path = f"{checkpoint_dir(spark)}/archives/{uuid.uuid4().hex}"
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.page_digests(warc.read_archives(spark, path))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words most typical of each."""
    return divergence.source_divergence(table(spark, folder, "documents"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector at a cosine of 0.95 and more; one vector of each component is kept."""
    found = vector_dedup.near_duplicates(table(spark, folder, "embeddings"), min_cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
