"""A training corpus from raw documents: quality, line and document deduplication, source mixing and packing.

Each stage is written as Parquet and read again by the next, so a stage can be rerun alone and a lost executor costs no more than
the files it was writing. ``run`` applies all stages to a folder's documents. Write a stage's result before you start the next one
from ``STAGES``: that removes the copies which the stage before has stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.line_dedup import drop_repeated_lines
from strata.llm.mixing import mix_sources
from strata.llm.packing import pack, piece_checksum
from strata.llm.quality import judge_quality
from strata.llm.queries import tokenizer
from strata.llm.shingle_join import jaccard_components
from strata.operators.keys import with_surrogate_key
from strata.session import checkpoint_dir, noted_copies, remove_noted

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Similar documents are packed side by side within stretches of this many documents of the mix.
STRETCH = 1024


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep. Verdicts are joined by id and text, so repeated ids are judged apart."""
    key = F.xxhash64("doc_id", "text")
    kept = judge_quality(docs.select("text", key.alias("key"))).where("kept").select("key").distinct()
    return docs.withColumn("key", key).join(kept, "key", "left_semi").select(*COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares 80 % of its runs of five words: the one with the smallest id, NULL last.

    Rows are compared under numbers of their own, as ids can be missing or repeated.
    """
    numbered = with_surrogate_key(docs.select(*COLUMNS, F.col("doc_id").isNull().alias("unknown")), "row", ["unknown", "doc_id"])
    first = jaccard_components(numbered, width=5, threshold=80, id_col="row").where("row = component_id").select("row")
    return numbered.join(first, "row", "left_semi").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in an order that interleaves the sources at their target weights."""
    return mix_sources(docs).orderBy("mix_order").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in full sequences of 4096 tokens, which follow the sources' target weights.

    The mix order is worked out again from the documents, as rows read from files have no order.
    """
    mixed = mix_sources(docs).withColumn("stretch", F.floor(F.col("mix_order") / STRETCH))
    return piece_checksum(pack(mixed, tokenizer("word_bpe_49k.json"), length=4096, end_id=2, lead_col="stretch"))


# Copies that the latest stage of this thread has stored for its result.
_latest: ContextVar[list[str]] = ContextVar("latest", default=[])


def _in_turn(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage``, after removing the stored copies of the stage before it, but for those that its input still reads."""

    @wraps(stage)
    def start(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_noted(docs, _latest.get())
        with noted_copies() as made:
            result = stage(spark, docs, sf_dir)
        _latest.set(made)
        return result

    return start


STAGES = [("quality rules", _in_turn(keep_good)), ("line dedup", _in_turn(drop_lines)), ("near duplicates", _in_turn(drop_near_copies)),
          ("source mixing", _in_turn(mix)), ("packing", _in_turn(pack_sequences))]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage for the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/pipeline/{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
