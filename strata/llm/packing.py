"""Packing of documents into training sequences of one length, with similar documents side by side.

Documents are laid out along a Hilbert curve through a small space into which their token vectors are
projected. The stream of tokens in that order is cut every ``length`` tokens, so only the last sequence of the
whole corpus can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.encode import encoder
from strata.llm.tasks import map_batches
from strata.llm.words import mix, text_slices
from strata.session import materialize

AXES = 3
BITS = 12


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (rows) with ``bits`` bits on each axis."""
    x = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    top = 1 << (bits - 1)
    step = top
    while step > 1:  # turn and mirror each cell so that the curve enters where the last cell ended
        low = step - 1
        for k in range(len(x)):
            inside = (x[k] & step) != 0
            swap = (x[0] ^ x[k]) & low
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swap)
            if k:
                x[k] = np.where(inside, x[k], x[k] ^ swap)
        step >>= 1
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros_like(x[0])
    step = top
    while step > 1:
        turn = np.where((x[-1] & step) != 0, turn ^ (step - 1), turn)
        step >>= 1
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | (((axis ^ turn) >> bit) & 1)
    return key


def project(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A point for each document: the hashed sum of its tokens' random directions, scaled by its length."""
    spread, sizes = mix(ids.astype(np.uint64) + np.uint64(1)), np.diff(offsets)
    points = np.empty((len(sizes), AXES), np.int64)
    for k in range(AXES):
        sums = np.append(0, np.cumsum(((spread >> np.uint64(16 * k)) & np.uint64(0xFFFF)).astype(np.int64)))[offsets]
        means = np.diff(sums) / np.maximum(sizes, 1) / 65535
        points[:, k] = np.clip(((means - 0.5) * 4 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
    points[sizes == 0] = 1 << (BITS - 1)
    return points


def pack(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, id_col: str = "doc_id",
         text_col: str = "text", lead_col: str | None = None) -> DataFrame:
    """One row for each piece of a document in a sequence, with the piece's token ids.

    Returns ``id_col``, ``start`` (tokens of its document before it), ``length``, ``ids`` (binary, little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` (from 0, without gaps) and ``offset`` (place in the sequence).
    Each document is its tokens and ``end_id``, so a NULL or empty text is that one token; NULL ids and repeated
    rows are packed like any other row, other columns are ignored and an empty table gives no rows. Every sequence
    is full but the last. With ``lead_col``, a whole number, documents are laid out in its order, and similar ones are
    side by side only among those of equal number.

    Texts are encoded once and stored. Only (row, number, curve key, tokens) are sorted; equal keys, such as those of many
    copies, are split over tasks by row. The running total needs one row for each sorted partition.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, row = encoder(spec.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, texts in text_slices(batch.column(1), 2 << 20):
                ids, offsets = tokens.ids(texts)
                keys = hilbert_keys(project(ids, offsets))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                packed = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(texts)), pa.int64()), batch.column(0).slice(start, len(texts)),
                     batch.column(2).slice(start, len(texts)), pa.array(np.diff(offsets)), pa.array(keys),
                     pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((offsets * packed.itemsize).astype(np.int32)),
                                                                     pa.py_buffer(packed)])],
                    names=["row", "doc", "lead", "doc_tokens", "curve", "ids"])
                row += len(texts)

    lead = F.lit(0) if lead_col is None else F.col(f"`{lead_col}`")
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc"), F.col(f"`{text_col}`").alias("text"), lead.cast("bigint").alias("lead"))
    stored = materialize(map_batches(texts, encode, "row bigint, doc bigint, lead bigint, doc_tokens bigint, curve bigint, ids binary"))
    places = stream_offsets(stored.select("row", "lead", "curve", "doc_tokens"), ["lead", "curve", "row"], "doc_tokens")

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, total, at, packed in zip(*[c.to_pylist() for c in batch.columns]):
                ids = np.frombuffer(packed, "<u2" if len(packed) == 2 * total else "<u4").astype("<u4")
                start = 0
                while start < total:
                    sequence, offset = divmod(at + start, length)
                    stop = min(total, start + length - offset)
                    out.append((doc, start, stop - start, ids[start:stop].tobytes(), total, sequence, offset))
                    start = stop
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if k == 3 else pa.int64()) for k, c in enumerate(zip(*out))],
                    names=["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = (stored.select("row", "doc", "doc_tokens", "ids").join(places, "row")
              .select("doc", "doc_tokens", "before", "ids"))
    return map_batches(placed, divide, "doc bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                       "sequence_id bigint, offset bigint").withColumnRenamed("doc", id_col)


def stream_offsets(rows: DataFrame, order_by: list[str], size: str) -> DataFrame:
    """(row, before): the total of ``size`` over all rows that come earlier in the order ``order_by``."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ends - sizes), pa.array(np.full(len(sizes), part)),
                                              pa.array(sizes)], names=["row", "local", "part", "size"])
            before = int(ends[-1]) if len(ends) else before

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by).select("row", size)
    local = materialize(map_batches(ordered, total, "row bigint, local bigint, part bigint, size bigint"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts_before = (local.groupBy("part").agg(F.sum("size").alias("size"))
                    .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("parts_before")))
    return local.join(F.broadcast(parts_before), "part").select("row", (F.col("parts_before") + F.col("local")).alias("before"))


def piece_checksum(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of their ids in place of the ids."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            sums = pa.array([zlib.crc32(i) for i in batch.column(at).to_pylist()], pa.int64())
            yield batch.set_column(at, "ids_crc32", sums)

    kinds = ", ".join("ids_crc32 bigint" if c == "ids" else f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return map_batches(pieces, checksum, kinds)
