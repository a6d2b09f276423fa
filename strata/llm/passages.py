"""Passages that repeat across documents, found exactly through hashes of their word windows.

A passage repeats when each of its windows of ``min_words`` words does. Every window belongs to the word run with the smallest hash
inside it, its seed, which is the same one in every copy. Windows whose seed occurs in one document only are dropped before any
window is hashed; the others are grouped by hash, so no pairs of documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tasks import map_batches
from strata.llm.words import hash_words, shingles, text_slices
from strata.session import materialize

SEED_WORDS = 20


def minimisers(runs: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``window`` values, the position of its smallest value; of equal values, the last counts."""
    views = np.lib.stride_tricks.sliding_window_view(runs[::-1], window)
    step = max(1, (1 << 20) // window)
    found = [views[i:i + step].argmin(axis=1) + np.arange(i, min(i + step, len(views))) for i in range(0, len(views), step)]
    return len(runs) - 1 - np.concatenate(found)[::-1]


def repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, start_word, end_word): the passages of each text that also occur in another text.

    Words are runs of bytes other than space and the control characters 9 to 13, compared exactly. A passage has at least
    ``min_words`` words, counted from 0, ``end_word`` not included; overlapping ones are joined. NULL, empty and shorter texts
    have none. Rows that repeat an id and text count as one document, and so do NULL ids with equal texts. Exact copies under
    other ids are repeated from end to end. An empty table gives no rows.

    Neighbouring windows with one seed form a stretch. Stretches that are equal in several documents are settled as a whole, and
    only one copy of each is taken apart into windows, so many copies of a text cost little more than one. All groups are reduced
    before the shuffle, so a passage that is in a third of all documents is no burden to a single task.
    """
    reach = min_words - SEED_WORDS
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    source = docs.select(text.alias("text"), F.col(f"`{id_col}`").cast("bigint").alias("doc"), F.xxhash64(F.col(f"`{id_col}`"), text).alias("key"))

    def seeds(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each text that is long enough: its number, words, the first window of each stretch, and the stretches' seeds."""
        hashes, offsets = hash_words(texts)
        runs = shingles(hashes, SEED_WORDS)
        for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            if b - a >= min_words:
                own = runs[a:b - SEED_WORDS + 1]
                at = minimisers(own, reach + 1)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                yield k, hashes[a:b], first, own[at[first]].view(np.int64)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(0)):
                keys = batch.column(1).slice(start, len(texts)).to_numpy()
                found = [(np.unique(values), k) for k, _, _, values in seeds(texts)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([v for v, _ in found])),
                                                      pa.array(np.repeat(keys[[k for _, k in found]], [len(v) for v, _ in found]))], names=["seed", "key"])

    selected = map_batches(source.select("text", "key"), select, "seed bigint, key bigint")
    shared = materialize(selected.groupBy("seed").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("seed"))
    holders = selected.join(shared, "seed", "left_semi").groupBy("key").agg(F.collect_list("seed").alias("seeds"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(0)):
                rows, at, sizes, windows = [], [], [], []
                for k, words, first, values in seeds(texts):
                    keep = np.isin(values, np.asarray(batch.column(3)[start + k].values))
                    size = np.diff(first, append=len(words) - min_words + 1)
                    windows.append(shingles(words, min_words)[np.repeat(keep, size)])
                    rows.append(np.full(keep.sum(), start + k))
                    at.append(first[keep])
                    sizes.append(size[keep])
                if rows:
                    ends = np.cumsum(np.concatenate([[0], *sizes]))
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(windows).view(np.int64)))
                    of = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays([batch.column(1).take(of), batch.column(2).take(of), pa.array(np.concatenate(at), pa.int64()), lists],
                                                     names=["doc", "key", "at", "windows"])

    whole = source.dropDuplicates(["key"]).join(holders, "key").select("text", "doc", "key", "seeds")
    stretches = materialize(map_batches(whole, hashed, "doc bigint, key bigint, at bigint, windows array<bigint>")
                            .withColumn("stretch", F.xxhash64("windows")))
    # The groups are stored before they are joined, so that Spark can split the rows of a very common stretch or window.
    spread = materialize(stretches.groupBy("stretch").agg(F.min("key").alias("low"), F.max("key").alias("high")))
    stretches = materialize(stretches.join(spread, "stretch"))
    shared = materialize(stretches.where("key = low").select("low", "high", F.explode("windows").alias("window"))
                         .groupBy("window").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low <> high").select("window"))
    parts = (stretches.where("low = high").select("doc", "key", "at", F.posexplode("windows").alias("step", "window"))
             .join(shared, "window", "left_semi").select("doc", "key", (F.col("at") + F.col("step")).alias("at"), F.lit(min_words).alias("words")))
    equal = stretches.where("low <> high").select("doc", "key", "at", (F.size("windows") + min_words - 1).alias("words"))
    spans = equal.unionByName(parts).withColumn("end", F.col("at") + F.col("words"))
    in_text = Window.partitionBy("key").orderBy("at", "end")
    apart = F.col("at") > F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("key", "passage").agg(F.first("doc").alias(id_col), F.min("at").alias("start_word"), F.max("end").alias("end_word"))
            .select(id_col, "start_word", "end_word"))
