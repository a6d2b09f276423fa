"""Exact similarity join of documents on word shingles, through a token-group matrix.

Documents whose shingle sets have a Jaccard similarity of at least ``threshold`` per cent are linked, and the
linked documents form components. The join runs in these steps:

1. Equal sets become one class, so copies cost nothing further.
2. Each class puts forward its first shingles in an order common to all classes, rare ones first. Two classes over
   the threshold share one of these, so all other pairs are ruled out without being formed.
3. Classes that share such a shingle are compared with one leader, which partitions similar classes into groups.
4. The matrix holds each group's shingles as one union, in blocks of bounded size. A class outside a group can only
   link into it if the union holds enough of its shingles. Only blocks for which this is so are opened and compared
   member by member.

Every pair that reaches the threshold lies in one group or passes the bound, so no link between different texts is
lost, while pairs inside a group need not be formed.

Whole sets take more room than the texts. Parities, a hundredth of their size, rule out most pairs first, and sets are then
made only for the classes that are still to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tasks import map_batches
from strata.llm.words import mix, shingle_sets, text_slices
from strata.session import materialize, remove_copy

# Shingle frequencies are kept in this many counters whatever the input, for they only order shingles.
SKETCH_BITS = 20
SKETCH_CHUNKS = 64
BLOCK_MEMBERS = 64
# Tasks look up in this many bits whether a class is wanted; a few others pass, which a join then drops.
MARKS = 1 << 24
_TOP = np.uint64(64 - SKETCH_BITS)


def _class_of(tokens: np.ndarray) -> int:
    """One number for a whole set: equal sets have equal numbers."""
    return int(mix(np.array([mix(tokens).sum() + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def shingle_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How common shingles are: occurrences over all texts, summed in 2**20 counters by hash.

    Tasks add up their own texts and send fixed-size chunks of counters, so 4 MB reach the driver at any scale.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                tokens = np.concatenate([np.empty(0, np.uint64), *shingle_sets(texts, width)])
                totals += np.bincount((tokens >> _TOP).astype(np.int64), minlength=len(totals))
        chunks = np.minimum(totals, 0xFFFFFFFF).astype("<u4").reshape(SKETCH_CHUNKS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(SKETCH_CHUNKS), pa.int32()),
                                          pa.array([c.tobytes() for c in chunks], pa.binary())], names=["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(
            [np.minimum(s, 0xFFFFFFFF).astype("<u4").tobytes() for s in sums.values()], pa.binary())], names=["chunk", "counts"])

    kind = "chunk int, counts binary"
    out = np.zeros((SKETCH_CHUNKS, (1 << SKETCH_BITS) // SKETCH_CHUNKS), np.int64)
    for row in map_batches(map_batches(docs, count, kind).repartition("chunk"), add, kind).collect():
        out[row.chunk] += np.frombuffer(row.counts, "<u4")
    return out.reshape(-1)


def jaccard_components(docs: DataFrame, width: int = 5, threshold: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(``id_col``, n_shingles, component_id) for every row of ``docs``.

    Words are runs of bytes other than space and the control characters 9 to 13, with A-Z in lower case. A set holds
    the distinct runs of ``width`` words; a text of fewer words has its whole sequence as one. Texts link when
    100 * intersection >= ``threshold`` * union. ``component_id`` is the smallest id reachable by links. NULL, empty
    and wordless texts have no shingles, link with nothing and keep their own id. A NULL id stays NULL and is never a
    component's id unless the component has no other. Repeated rows come back repeated; other columns are ignored.

    Sets are compared on 64-bit hashes of their shingles. Even for two texts of a million shingles each, the chance that the
    intersection comes out too large is below one in ten million.
    """
    source = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{id_col}`").cast("bigint").alias("doc"))
    spark = docs.sparkSession
    frequency = shingle_frequencies(source.select("text"), width)
    usual = frequency.mean() + 8 * np.sqrt(frequency.mean()) + 8
    common = spark.sparkContext.broadcast(np.log2(np.maximum(frequency / usual, 1)).astype(np.uint8))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(0)):
                rows = []
                for tokens in shingle_sets(texts, width):
                    order = np.lexsort((tokens, common.value[(tokens >> _TOP).astype(np.int64)]))
                    ahead = len(tokens) - -(-threshold * len(tokens) // 100) + 1 if len(tokens) else 0
                    rows.append((len(tokens), _class_of(tokens), _parity(tokens), tokens[order[:ahead]].view(np.int64)))
                sizes, classes, parities, firsts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(start, len(rows)), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                     pa.array(parities, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))], names=["doc", "n", "class", "parity", "tokens"])

    described = materialize(map_batches(source, describe, "doc bigint, n bigint, class bigint, parity binary, tokens array<bigint>"))
    sized = materialize(described.select("doc", "n", "class"))
    links = _links(source.select("text"), described, width, threshold)
    labels = connected_components(links).withColumnRenamed("node", "class")
    labelled = (sized.where("n > 0").join(labels, "class", "left")
                .select("doc", "n", F.coalesce("label", "class").alias("label")))
    smallest = labelled.groupBy("label").agg(F.min("doc").alias("component_id"))
    return (labelled.join(smallest, "label").select("doc", "n", "component_id")
            .unionByName(sized.where("n = 0").select("doc", "n", F.col("doc").alias("component_id")))
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), "component_id"))


def _links(texts: DataFrame, described: DataFrame, width: int, threshold: int) -> DataFrame:
    """(a, b): enough pairs of similar classes to connect all that are similar. ``described`` is removed after use."""
    ahead = described.where("n > 0").select("class", "n", F.size("tokens").alias("ahead"), F.explode("tokens").alias("token"))
    met = ahead.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    shared = materialize(ahead.join(met.select("token"), "token", "left_semi").distinct())
    parities = materialize(described.where("n > 0").select("class", "n", "parity").dropDuplicates(["class"]))
    remove_copy(described)

    # The leader is the class with the fewest shingles of its own: what edited copies were made from.
    own = shared.groupBy("class").agg((F.first("ahead") - F.count(F.lit(1))).alias("own"))
    ranked = materialize(shared.join(own, "class"))
    remove_copy(shared)
    leaders = ranked.groupBy("token").agg(F.min(F.struct("own", "class", "n")).alias("lead"))
    stars = (ranked.join(leaders, "token")
             .select(F.col("lead.class").alias("a"), F.col("class").alias("b"), F.col("lead.n").alias("na"), F.col("n").alias("nb"))
             .where(f"a <> b and 100 * least(na, nb) >= {threshold} * greatest(na, nb)").select("a", "b").distinct())
    stars = _likely(stars, parities, threshold)
    sets = _sets(texts, _ends(stars), width)
    links = materialize(similar(stars, sets, threshold))
    remove_copy(sets)

    groups = connected_components(links).withColumnRenamed("node", "class")
    blocks = groups.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).alias("blocks"))
    groups = groups.join(blocks, "label").select("class", "label", F.xxhash64("label", F.pmod(F.xxhash64("class"), "blocks")).alias("block"))
    placed = materialize(ranked.join(groups, "class", "left").select(
        "token", "class", "n", F.coalesce("label", "class").alias("label"), F.coalesce("block", F.xxhash64("class")).alias("block")))
    remove_copy(ranked)
    apart = placed.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    across = materialize(placed.join(apart.select("token"), "token", "left_semi"))
    remove_copy(placed)
    members = materialize(across.select("class", "n", "block").distinct())
    rows = across.groupBy("token", "block").agg(F.first("label").alias("of"), F.min("n").alias("least"), F.max("n").alias("most"))
    near = materialize(across.drop("block").join(rows, "token").where(
        f"label > of and 100 * most >= {threshold} * n and 100 * n >= {threshold} * least").select("class", "n", "block").distinct())
    remove_copy(across)

    # Parities go first, so whole sets are made and moved only for classes and blocks that they leave.
    held = members.groupBy("block").agg(F.count(F.lit(1)).alias("held"))
    likely = materialize(_likely_members(near, members, parities, threshold)
                         .join(members.select(F.col("class").alias("b"), "block"), "b").join(held, "block"))
    # A block of one member needs no bound of its own: comparing the pair costs no more.
    alone = likely.where("held = 1").select("a", "b")
    bounded = likely.where("held > 1").select(F.col("a").alias("class"), "block").distinct()
    several = members.select("class", "block").join(bounded.select("block").distinct(), "block")
    sets = _sets(texts, _ends(alone).union(bounded.select("class")).union(several.select("class")).distinct(), width)
    unions = materialize(_unions(several.join(sets, "class")))
    opened = _bounded(bounded, sets, unions, threshold).withColumnRenamed("class", "a")
    opened = likely.where("held > 1").join(opened, ["a", "block"], "left_semi").select("a", "b")
    return links.union(similar(alone.union(opened), sets, threshold))


def _ends(pairs: DataFrame) -> DataFrame:
    """The classes in pairs (a, b), each once."""
    return pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()


def _sets(texts: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """(class, set) of the given classes, made again from the texts; a set is its sorted 64-bit hashes."""
    classes = materialize(classes)
    slot = F.pmod("class", F.lit(MARKS)) + 1
    marked = np.zeros(MARKS // 8, np.uint8)
    for row in classes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect():
        part = np.frombuffer(row.bits, np.uint8)
        marked[(row.part - 1) * len(part):row.part * len(part)] = part
    wanted = texts.sparkSession.sparkContext.broadcast(marked)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                found = [(c, s.astype("<u8").tobytes()) for s in shingle_sets(part, width)
                         if wanted.value[(c := _class_of(s)) % MARKS >> 3] >> (c & 7) & 1]
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())],
                                                 names=["class", "set"])

    packed = map_batches(texts, pack, "class bigint, set binary").dropDuplicates(["class"])
    return materialize(packed.join(classes, "class", "left_semi"))


def _parity(tokens: np.ndarray) -> bytes:
    """Whether each of some buckets, half as many as shingles or more, holds an odd number of them.

    Sets differ in at least as many shingles as in odd buckets, which rules out most pairs at a small part of the sets' size.
    """
    buckets = 64
    while 2 * buckets < len(tokens):
        buckets *= 2
    return np.packbits((np.bincount((tokens % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1).astype(np.uint8), bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles in one of two sets only, from their parities."""
    width = min(len(a), len(b))
    x, y = (np.bitwise_xor.reduce(np.frombuffer(p, np.uint8).reshape(-1, width)) for p in (a, b))
    return int(np.bitwise_count(x ^ y).sum())


def _unions(sets: DataFrame) -> DataFrame:
    """(block, tokens): the union of the sets of each block, which has about ``BLOCK_MEMBERS`` of them."""

    def unite(table: pa.Table) -> pa.Table:
        tokens = np.unique(np.frombuffer(b"".join(table.column("set").to_pylist()), "<u8"))
        return pa.table({"block": table.column("block").slice(0, 1), "tokens": pa.array([tokens.tobytes()], pa.binary())})

    return sets.select("block", "set").groupBy("block").applyInArrow(unite, "block bigint, tokens binary")


def _common(a: bytes, b: bytes) -> int:
    both = np.concatenate([np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")])
    both.sort()
    return int((both[1:] == both[:-1]).sum())


def _bounded(near: DataFrame, sets: DataFrame, unions: DataFrame, threshold: int) -> DataFrame:
    """(class, block) where the block's union holds enough of the class for a link to one of its members."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [100 * _common(s, t) >= threshold * (len(s) // 8)
                    for s, t in zip(batch.column("set").to_pylist(), batch.column("tokens").to_pylist())]
            yield batch.select(["class", "block"]).filter(pa.array(good, pa.bool_()))

    both = near.join(sets, "class").join(unions, "block").select("class", "block", "set", "tokens")
    return map_batches(both, keep, "class bigint, block bigint")


def _likely(pairs: DataFrame, parities: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) of classes whose parities allow the threshold."""

    def may_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [(100 + threshold) * _least_difference(x, y) <= (100 - threshold) * n
                    for x, y, n in zip(*[batch.column(c).to_pylist() for c in ("x", "y", "n")])]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    light = [parities.select(F.col("class").alias(c), F.col("parity").alias(p), F.col("n").alias(f"n{p}")) for c, p in (("a", "x"), ("b", "y"))]
    both = pairs.join(light[0], "a").join(light[1], "b").select("a", "b", "x", "y", (F.col("nx") + F.col("ny")).alias("n"))
    return materialize(map_batches(both, may_reach, "a bigint, b bigint"))


def _likely_members(near: DataFrame, members: DataFrame, parities: DataFrame, threshold: int) -> DataFrame:
    """(a, b): the classes of ``near`` (class, n, block) with the members of their block whose sizes and parities allow the threshold.

    A block's parities travel as one row, so pairs that are ruled out are never rows.
    """

    def may_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(a, m["class"]) for a, n, x, inside in zip(*[batch.column(c).to_pylist() for c in ("class", "n", "parity", "inside")])
                     for m in inside if 100 * min(n, m["n"]) >= threshold * max(n, m["n"])
                     and (100 + threshold) * _least_difference(x, m["parity"]) <= (100 - threshold) * (n + m["n"])]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    known = parities.select("class", "parity")
    blocks = members.join(known, "class").groupBy("block").agg(F.collect_list(F.struct("class", "n", "parity")).alias("inside"))
    both = near.join(known, "class").join(blocks, "block").select("class", "n", "parity", "inside")
    return materialize(map_batches(both, may_reach, "a bigint, b bigint"))


def similar(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets reach the threshold."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                both = _common(x, y)
                good.append(100 * both >= threshold * ((len(x) + len(y)) // 8 - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    both = (pairs.join(sets.select(F.col("class").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("set").alias("y")), "b").select("a", "b", "x", "y"))
    return map_batches(both, keep, "a bigint, b bigint")
