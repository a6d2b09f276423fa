"""Token counts of whole texts, kept in a cache so that no content is encoded twice.

The cache is an append-only Parquet table of (tokenizer digest, content digest, token count). A run looks its
texts up by digest, encodes one copy of each content that is missing, and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.encode import encoder
from strata.llm.tasks import map_batches
from strata.llm.words import text_slices

CACHE_SCHEMA = T.StructType([T.StructField("tokenizer", T.StringType()), T.StructField("content", T.BinaryType()),
                             T.StructField("n_tokens", T.LongType())])


def tokenizer_digest(spec: str) -> str:
    """Names one version of a tokenizer: its file and the library that runs it."""
    import tokenizers

    return hashlib.sha256(f"{tokenizers.__version__}\n{spec}".encode()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, text_col: str = "text",
                 name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text_col`` added as ``name``.

    Tokens are those the tokenizer gives for the whole text, without added begin or end tokens. NULL and empty
    texts have 0 tokens. Every row is kept, repeated rows too; an existing column ``name`` is replaced. An empty
    input gives an empty result.

    Content is normalised only as far as no count can change: NULL becomes the empty text. Copies meet on their
    digest with one row for each task, so a text that fills a third of the table is one row for each task in the
    shuffle. A stopped run leaves counts that are right by themselves, and rows written twice are read once.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    version = tokenizer_digest(spec.value)
    content = F.unhex(F.sha2(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec.value)
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                counts = np.diff(tokens.ids(texts)[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(counts)), batch.column(0).slice(start, len(counts)),
                     pa.array(counts, pa.int64())], names=CACHE_SCHEMA.names)

    texts = docs.select(content.alias("content"), F.col(f"`{text_col}`").alias("text")).dropDuplicates(["content"])
    missing = texts.join(known_counts(spark, cache_path, version), "content", "left_anti")
    map_batches(missing, encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    counts = known_counts(spark, cache_path, version).withColumnRenamed("n_tokens", "__n_tokens")
    keyed = docs.drop(name).withColumn("__content", content)
    return (keyed.join(counts, F.col("__content") == F.col("content"), "left")
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != name], F.col("__n_tokens").alias(name)))


def known_counts(spark, cache_path: str, version: str) -> DataFrame:
    """(content, n_tokens) of one tokenizer version in the cache, each content once; empty if there is no cache."""
    path = spark._jvm.org.apache.hadoop.fs.Path(cache_path)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE_SCHEMA).select("content", "n_tokens")
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
