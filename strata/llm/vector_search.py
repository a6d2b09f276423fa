"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. The index holds, for a block of rows, one bitmap for each bit of each component.
A query's scores for the whole block are sums of these bitmaps, added with bitwise full adders, and the best rows are
selected from the most significant slice of the sums downward. Rows tied at the boundary are settled by their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tasks import map_batches
from strata.session import materialize

BLOCK_ROWS = 1 << 16
QUERY_ROWS = 512


class BitSlicedBlock:
    """Bitmaps of one block of integer vectors, whose ids must ascend."""

    def __init__(self, values: np.ndarray):
        self.rows, self.low = len(values), values.min(axis=0)
        shifted = (values - self.low).astype(np.uint64)
        self.bits = max(1, int(shifted.max()).bit_length())
        words = -(-self.rows // 64)
        self.slices = np.zeros((values.shape[1], self.bits, words), np.uint64)
        for bit in range(self.bits):
            packed = np.packbits(((shifted >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8).T, axis=1, bitorder="little")
            padded = np.pad(packed, ((0, 0), (0, words * 8 - packed.shape[1])))
            self.slices[:, bit] = np.ascontiguousarray(padded).view(np.uint64)
        self.all = np.zeros(words * 8, np.uint8)
        ones = np.packbits(np.ones(self.rows, np.uint8), bitorder="little")
        self.all[:len(ones)] = ones
        self.all = self.all.view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of an amount that orders the rows as their inner products do.

        A negative weight adds the inverted component instead, which shifts every row's sum alike.
        """
        size = np.abs(query)
        sources = np.where((query < 0)[:, None, None], ~self.slices, self.slices) if (query < 0).any() else self.slices
        waiting: dict[int, list[np.ndarray]] = {}
        for shift in range(int(size.max()).bit_length() if len(size) else 0):
            dims = np.flatnonzero((size >> shift) & 1)
            if len(dims):
                for bit in range(self.bits):
                    waiting.setdefault(shift + bit, []).append(sources[dims, bit])
        out, weight = [], 0
        while weight in waiting or any(w > weight for w in waiting):
            maps = np.concatenate(waiting.pop(weight)) if weight in waiting else np.zeros((1, len(self.all)), np.uint64)
            while len(maps) > 1:  # three bitmaps of one weight make one of it and one of the next
                if len(maps) == 2:
                    maps = np.concatenate([maps, np.zeros((1, maps.shape[1]), np.uint64)])
                third = len(maps) // 3
                a, b, c = maps[:third], maps[third:2 * third], maps[2 * third:3 * third]
                either = a ^ b
                waiting.setdefault(weight + 1, []).append((a & b) | (c & either))
                maps = np.concatenate([either ^ c, maps[3 * third:]])
            out.append(maps[0])
            weight += 1
        return out

    def top(self, query: np.ndarray, k: int, without: int | None = None) -> np.ndarray:
        """Places of the ``k`` rows with the highest scores, ties to the first; ``without`` is left out."""
        sure, tied = np.zeros_like(self.all), self.all.copy()
        if without is not None:
            tied[without >> 6] &= ~(np.uint64(1) << np.uint64(without & 63))
        count = 0
        for part in reversed(self.scores(query)):
            high = tied & part
            n = int(np.bitwise_count(high).sum())
            if count + n > k:
                tied = high
            else:
                sure, tied, count = sure | high, tied & ~part, count + n
        places = [np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little")) for m in (sure, tied)]
        return np.concatenate([places[0], places[1][:k - count]])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
            vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, ``id_col``, score): for each row that meets ``is_query``, the ``k`` best other rows.

    Component x counts as floor(``scale`` * x), and the score is the integer inner product. Equal scores go to the
    smaller id, and fewer than ``k`` rows are returned where fewer exist. Vectors that are NULL, hold a NULL or a
    non-finite component, or have a NULL id take no part. Rows that repeat an id count as rows of their own, and only
    the query's own row is left out. All vectors must have one length. An empty table gives no rows.

    Rows are numbered in id order and indexed in blocks; queries meet every block in batches, and each block returns
    at most ``k`` rows for a query, so tasks stay small whatever the number of equal vectors.
    """
    v = F.col(f"`{vector_col}`")
    valid = vectors.where(F.col(f"`{id_col}`").isNotNull() & v.isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = valid.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                        F.transform(v, lambda x: F.floor(x.cast("double") * scale)).alias("v"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= block_rows:
                table = pa.Table.from_batches(held)
                yield packed(table.slice(0, block_rows), block)
                held, block = table.slice(block_rows).to_batches(), block + 1
        if sum(map(len, held)):
            yield packed(pa.Table.from_batches(held), block)

    def packed(table: pa.Table, block: int) -> pa.RecordBatch:
        flat = table.column("v").combine_chunks().flatten().to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([len(flat) // len(table)]), pa.array([table.column("id").to_numpy().astype("<i8").tobytes()]),
             pa.array([table.column("asks").to_numpy().tobytes()]), pa.array([flat.astype("<i8").tobytes()])],
            names=["block", "width", "ids", "asks", "v"])

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    blocks = materialize(map_batches(ordered, number, "block bigint, width bigint, ids binary, asks binary, v binary"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, width, ids, asks, flat in zip(*[c.to_pylist() for c in batch.columns]):
                at = np.flatnonzero(np.frombuffer(asks, bool))
                own, values = np.frombuffer(ids, "<i8"), np.frombuffer(flat, "<i8").reshape(-1, width)
                for i in range(0, len(at), QUERY_ROWS):
                    some = at[i:i + QUERY_ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([some.astype("<i8").tobytes()]), pa.array([own[some].tobytes()]),
                         pa.array([values[some].tobytes()])], names=["from", "at", "query_ids", "queries"])

    queries = map_batches(blocks, ask, "from bigint, at binary, query_ids binary, queries binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index = None, None
        for batch in batches:
            for block, width, ids, flat, origin, at, query_ids, asked in zip(*[c.to_pylist() for c in batch.columns]):
                if block != last:
                    own, values = np.frombuffer(ids, "<i8"), np.frombuffer(flat, "<i8").reshape(-1, width)
                    last, index = block, BitSlicedBlock(values)
                out = []
                for place, query_id, query in zip(np.frombuffer(at, "<i8").tolist(), np.frombuffer(query_ids, "<i8").tolist(),
                                                  np.frombuffer(asked, "<i8").reshape(-1, width)):
                    best = index.top(query, k, place if origin == block else None)
                    out.append((np.full(len(best), origin), np.full(len(best), place), np.full(len(best), query_id),
                                own[best], values[best] @ query))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)],
                                                 names=["from", "at", "query_id", "id", "score"])

    # Every batch of queries is sent to every block: the stated queries against all rows.
    names = blocks.select("block").agg(F.collect_list("block").alias("blocks"))
    meetings = queries.join(F.broadcast(names)).withColumn("block", F.explode("blocks")).drop("blocks")
    pairs = blocks.select("block", "width", "ids", "v").join(meetings, "block").select(
        "block", "width", "ids", "v", "from", "at", "query_ids", "queries")
    found = map_batches(pairs, search, "from bigint, at bigint, query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("from", "at").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
