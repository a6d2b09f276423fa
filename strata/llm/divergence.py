"""How far the sources of one language differ in the words they use.

The vocabulary of a language is a table with one column of counts for each source. Most terms are rare, so terms are
reordered until those with equal counts in every source lie together. Each column is then stored as runs of equal counts.
Two sources are compared by intersecting the boundaries of their runs: the divergence of a pair of counts is worked out once
for a run and multiplied by its length, however many terms lie in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import int_div
from strata.llm.tasks import map_batches
from strata.session import materialize

# A share is counted in parts of SCALE, after adding SMOOTHING to every count.
SCALE_STEPS, SMOOTHING = 3, 2
SCALE = 1000 ** SCALE_STEPS
# Distinct (source, term) pairs that a task counts before it hands them on, and bytes of a text taken at a time.
HELD_TERMS, TEXT_BYTES = 300_000, 8 << 20

# Letters A-Z become lower case, bytes beyond ASCII stay, and all others separate terms.
_TERM_BYTES = bytes(b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_NO_TERM = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")


def term_parts(text: bytes, part_bytes: int = TEXT_BYTES) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of about ``part_bytes`` of text; no term is cut."""
    start = 0
    while start < len(text):
        border = _NO_TERM.search(text, start + part_bytes)
        stop = border.start() if border else len(text)
        yield text[start:stop].translate(_TERM_BYTES).split()
        start = stop


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of terms and of texts with them for each (lang, source), added up in the task; every group also has the term ''."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, texts) in found.items():
            terms = [b"", *times]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array([0, *times.values()], pa.int64()), pa.array([texts[t] for t in terms], pa.int64())],
                names=["lang", "source", "term", "n", "texts"])
        found.clear()

    for batch in batches:
        text = batch.column(2).cast(pa.large_binary())
        for lang, source, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), text):
            times, texts = found.setdefault((lang, source), (Counter(), Counter()))
            own: set[bytes] = set()
            for terms in term_parts(content.as_py()):
                times.update(terms)
                own.update(terms)
            texts.update(own)
        if sum(len(times) for times, _ in found.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def share(n, size, divide):
    """1 + floor(SCALE * (n + SMOOTHING) / size), by long division, so that no product leaves 64 bits below 9e15 counted terms."""
    whole, rest = 0, n + SMOOTHING
    for _ in range(SCALE_STEPS):
        whole, rest = whole * 1000 + divide(rest * 1000, size), (rest * 1000) % size
    return whole + 1


def _runs(counts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(end, count) of each run of equal counts, where row i stands for lengths[i] terms."""
    last = np.flatnonzero(np.append(counts[1:] != counts[:-1], True))
    return np.cumsum(lengths)[last], counts[last]


def _encode_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language and batch of the ordered vocabulary: the runs of every source's column."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        lengths = batch.column(2).to_numpy()
        columns = batch.column(1)
        sizes = np.diff(columns.offsets.to_numpy())
        row = np.repeat(np.arange(len(batch)), sizes)
        entries = columns.flatten()
        source, index = np.unique(np.array(entries.field(0).to_pylist(), dtype=object), return_inverse=True)
        n = entries.field(1).to_numpy()
        for first in np.flatnonzero(np.append(True, langs[1:] != langs[:-1])):
            stop = first + int((langs[first:] == langs[first]).sum())
            inside = (row >= first) & (row < stop)
            runs = []
            for k in np.unique(index[inside]):
                mine = inside & (index == k)
                counts = np.zeros(stop - first, np.int64)
                counts[row[mine] - first] = n[mine]
                ends, values = _runs(counts, lengths[first:stop])
                runs.append({"source": source[k], "ends": ends, "counts": values})
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[first]]), pa.array([int(lengths[first:stop].sum())]), pa.array([runs], _RUNS)],
                names=["lang", "terms", "runs"])


_RUNS = pa.list_(pa.struct([("source", pa.string()), ("ends", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))]))
_RUNS_SCHEMA = "lang string, terms bigint, runs array<struct<source:string,ends:array<bigint>,counts:array<bigint>>>"


def _compare_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The divergence of each two sources within one block, from the shared boundaries of their runs."""
    for batch in batches:
        for lang, terms, runs, groups, total in zip(*[c.to_pylist() for c in batch.columns]):
            known = {r["source"]: (np.array(r["ends"]), np.array(r["counts"])) for r in runs}
            absent = np.array([terms]), np.array([0])
            columns = []
            for group in groups:
                ends, counts = known.get(group["source"], absent)
                columns.append((group["source"], ends, share(counts, max(1, group["size"] + total), np.floor_divide)))
            first, second, value = [], [], []
            for i, (a, ends_a, p) in enumerate(columns):
                for b, ends_b, q in columns[i + 1:]:
                    ends = np.union1d(ends_a, ends_b)
                    x, y = p[np.searchsorted(ends_a, ends)], q[np.searchsorted(ends_b, ends)]
                    first.append(a), second.append(b)
                    value.append(int(((x - y) ** 2 // (x + y) * np.diff(ends, prepend=0)).sum()))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(value), pa.string()), pa.array(first, pa.string()),
                                              pa.array(second, pa.string()), pa.array(value, pa.int64())],
                                             names=["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_texts: int = 10, top_terms: int = 10, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): what tells each source apart from the others of its language.

    Part ``pair`` ranks all other sources by their divergence, the greatest first. Part ``term`` ranks the ``top_terms`` terms
    that the source uses more than its language does. Terms are runs of letters, in lower case for A-Z; a language keeps those
    in at least ``min_texts`` of its texts. With p and q the smoothed shares of a term on both sides, in parts of a thousand
    million, a term diverges by floor((p - q)^2 / (p + q)), and a pair by the sum over all kept terms. All numbers are exact
    integers. Equal values are ranked by item.

    NULL in any of the three columns counts as empty text. Sources without any term are compared too; where a language keeps no
    term, all values are 0. Repeated rows count each time. An empty table gives no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n)
                          for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = map_batches(texts, _count_terms, "lang string, source string, term string, n bigint, texts bigint")
    terms = (counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
             .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"),
                                          F.array_sort(F.collect_list(F.struct("source", "n"))).alias("columns")))
    # The term '' stands for no term: its columns name every source of the language.
    vocabulary = materialize(terms.where((F.col("texts") >= min_texts) | (F.col("term") == "")).drop("texts"))

    entries = vocabulary.select("lang", "term", F.col("n").alias("lang_n"), F.inline("columns"))
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = vocabulary.groupBy("lang").agg(F.sum("n").alias("lang_size"), (SMOOTHING * F.count_if(F.col("term") != "")).alias("smoothing"))

    reordered = (vocabulary.groupBy("lang", "columns").agg(F.count_if(F.col("term") != "").alias("terms"))
                 .repartitionByRange("lang", "columns").sortWithinPartitions("lang", "columns").select("lang", "columns", "terms"))
    blocks = map_batches(reordered, _encode_columns, _RUNS_SCHEMA)
    groups = sizes.groupBy("lang").agg(F.collect_list(F.struct("source", "size")).alias("groups"))
    compared = map_batches(blocks.join(groups.join(langs, "lang"), "lang").select("lang", "terms", "runs", "groups", "smoothing"),
                           _compare_columns, "lang string, a string, b string, value bigint")
    pairs = compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("pair"), "value")

    used = entries.where("term <> '' AND n > 0").join(sizes, ["lang", "source"]).join(langs, "lang")
    shares = used.select("lang", "source", "term", share(F.col("n"), F.col("size") + F.col("smoothing"), int_div).alias("p"),
                         share(F.col("lang_n"), F.col("lang_size") + F.col("smoothing"), int_div).alias("q"))
    gap = F.col("p") - F.col("q")
    typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                           int_div(gap * gap, F.col("p") + F.col("q")).alias("value"))
    return _ranked(both.select("lang", "pair.source", "pair.item", "value"), "pair").unionByName(
        _ranked(typical, "term").where(F.col("rank") <= top_terms))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order: Column = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.withColumn("rank", order).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
