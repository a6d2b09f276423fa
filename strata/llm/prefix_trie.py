"""A trie of conversations by their common first turns.

Chats that start alike need their first turns stored, shown or computed only once. The trie is kept compacted: a chain of
turns without a branch is one edge of one conversation, its owner. Every edge is found by a handle, the hash of its prefix at
the depth in it that the highest power of two divides. A new conversation searches the depth of its exit node by such depths
(a fat binary search), so it asks for about log2(turns) handles, not for one of each prefix. Conversations are inserted in
batches; only the turns beyond their exit nodes are grouped. At the end the edges are expanded into one row for each node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tasks import map_batches
from strata.session import materialize

# One conversation in SEED_SHARE makes the first batch; the later ones search the trie of it.
SEED_SHARE = 8


def prefixes(turns: DataFrame, conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
             text_col: str = "text") -> DataFrame:
    """(conv, depth, a, b, words, words_so_far): each conversation's first ``depth`` turns as a 128-bit hash (a, b).

    The hash of a prefix combines one hash for each turn and its place, so it is a running total. Depth 0 is the start.
    """
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role_col, text_col))
    read = turns.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"), role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "x", "y")
    placed = read.withColumn("depth", F.row_number().over(order).cast("bigint"))
    before = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("conv", "depth", F.bit_xor(F.xxhash64("depth", "x", "y")).over(before).alias("a"),
                           F.bit_xor(F.xxhash64("y", "depth", "x")).over(before).alias("b"), "words",
                           F.sum("words").over(before).alias("words_so_far"))
    zero = F.lit(0).cast("bigint")
    starts = conversations.select(F.col(f"`{id_col}`").alias("conv")).where("conv IS NOT NULL").distinct().select(
        "conv", *[zero.alias(c) for c in summed.columns[1:]])
    return starts.unionByName(summed)


def _fattest(low: Column, high: Column) -> Column:
    """The number in (low, high] that the highest power of two divides."""
    bits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, bits), bits)


def _edges(rows: DataFrame, segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the trie: each node with the lowest depth of its edge, and each edge with its handle.

    A segment is the part of a conversation that no earlier one has. It is cut where another segment leaves it and where a
    conversation ends.
    """
    cuts = segments.where("stop > start").select("conv", F.col("stop").alias("depth")).union(
        segments.where("parent IS NOT NULL").select("parent", "start")).distinct().withColumn("cut", F.col("depth"))
    below = Window.partitionBy("conv").orderBy("depth").rowsBetween(0, Window.unboundedFollowing)
    nodes = materialize(
        rows.join(segments.select("conv", "start"), "conv").where("depth > start").join(cuts, ["conv", "depth"], "left")
        .select(F.col("conv").alias("owner"), "depth", "a", "b", "words", "words_so_far",
                F.first("cut", ignorenulls=True).over(below).alias("bottom")))
    place = F.col("depth") + 1
    edges = materialize(nodes.groupBy("owner", "bottom").agg(
        F.min("depth").alias("first"), F.sum("words").alias("words"), F.max("words_so_far").alias("words_so_far"),
        F.max_by(F.struct("depth", "a", "b"), place.bitwiseAND(-place)).alias("handle"),
        F.min_by(F.struct("a", "b"), "depth").alias("top_hash"), F.max_by(F.struct("a", "b"), "depth").alias("bottom_hash")))
    return nodes, edges


def _exits(rows: DataFrame, nodes: DataFrame, edges: DataFrame, new: DataFrame) -> DataFrame:
    """(conv, known, at): the depth to which the trie holds each new conversation, and the owner of the node there."""
    handles = edges.select("owner", "first", "bottom", "bottom_hash", F.col("handle.depth").alias("depth"),
                           F.col("handle.a").alias("a"), F.col("handle.b").alias("b"))
    searching = new.select("conv", F.lit(-1).cast("bigint").alias("low"), F.col("length").alias("high"),
                           *[F.lit(None).cast(handles.schema[c].dataType).alias(c) for c in ("owner", "first", "bottom")])
    found = []
    for _ in range(64):
        asked = searching.withColumn("depth", _fattest(F.col("low") + 1, F.col("high") + 1) - 1)
        hits = asked.join(rows.select("conv", "depth", "a", "b"), ["conv", "depth"]).join(
            handles.select("depth", "a", "b", F.struct("owner", "first", "bottom").alias("hit")), ["depth", "a", "b"], "left")
        hit = F.col("hit").isNotNull()
        step = materialize(hits.select(
            "conv", F.when(hit, F.col("hit.bottom")).otherwise(F.col("low")).alias("low"),
            F.when(hit, F.col("high")).otherwise(F.col("depth") - 1).alias("high"),
            *[F.when(hit, F.col(f"hit.{c}")).otherwise(F.col(c)).alias(c) for c in ("owner", "first", "bottom")]))
        found.append(step.where("low >= high").select("conv", "owner", "first", "bottom"))
        searching = step.where("low < high")
        if not searching.take(1):
            break
    last = found[0]
    for part in found[1:]:
        last = last.union(part)
    # The edge found holds the conversation at its handle. If it holds it down to its end, the next turn may lead into a child;
    # so it is at the very start where no handle was found.
    ends = (last.join(rows.select("conv", F.col("depth").alias("bottom"), F.struct("a", "b").alias("here")), ["conv", "bottom"], "left")
            .join(edges.select("owner", "bottom", "bottom_hash"), ["owner", "bottom"], "left")
            .withColumns({"whole": F.col("owner").isNull() | F.coalesce(F.expr("here = bottom_hash"), F.lit(False)),
                          "bottom": F.coalesce("bottom", F.lit(-1).cast("bigint"))}))
    following = rows.select("conv", (F.col("depth") - 1).alias("bottom"), F.struct("a", "b").alias("top_hash"))
    children = edges.select((F.col("first") - 1).alias("bottom"), "top_hash", F.struct("owner", "first", "bottom").alias("child"))
    exits = materialize(ends.join(following, ["conv", "bottom"], "left").join(children, ["bottom", "top_hash"], "left").select(
        "conv", F.when(F.col("whole"), F.col("bottom")).alias("known"), F.when(F.col("whole"), F.col("owner")).alias("at"),
        F.when(~F.col("whole"), F.struct("owner", "first", "bottom")).otherwise(F.col("child")).alias("edge")))
    along = exits.where("edge IS NOT NULL").select("conv", F.col("edge.owner").alias("owner"), F.col("edge.bottom").alias("bottom"))
    partly = (along.join(rows.select("conv", "depth", "a", "b"), "conv")
              .join(nodes.select("owner", "bottom", "depth", "a", "b"), ["owner", "bottom", "depth", "a", "b"])
              .groupBy("conv").agg(F.max("depth").alias("inside"), F.first("owner").alias("inside_owner")))
    return exits.join(partly, "conv", "left").select(
        "conv", F.coalesce("inside", "known").alias("known"), F.coalesce("inside_owner", "at").alias("at"))


def _segments(rows: DataFrame, new: DataFrame, exits: DataFrame) -> DataFrame:
    """(conv, start, stop, parent): the depths that each new conversation adds, below the node of ``parent`` at depth ``start``.

    Of the new conversations that share a prefix, the smallest owns it.
    """
    beyond = rows.join(new.join(exits, "conv"), "conv").where("depth > known")
    owners = beyond.groupBy("depth", "a", "b").agg(F.min("conv").alias("owner"))
    shared = (beyond.select("conv", "depth", "a", "b").join(owners, ["depth", "a", "b"]).where("owner <> conv")
              .groupBy("conv").agg(F.max(F.struct("depth", "owner")).alias("left")))
    return new.join(exits, "conv").join(shared, "conv", "left").select(
        "conv", F.coalesce("left.depth", "known").alias("start"), F.col("length").alias("stop"),
        F.coalesce("left.owner", "at").alias("parent"))


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row for each distinct prefix. ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> PrefixTrie:
    """The trie of all conversations by role and text of their turns.

    ``nodes`` has, for each distinct sequence of first turns: ``conv``, the smallest conversation that starts with it; ``depth``,
    its number of turns; ``parent_conv``, that of the sequence one turn shorter (NULL at depth 0); ``n_convs``, the
    conversations that start with it; ``n_children``; ``n_leaves``, the sequences below it (itself included) that nothing
    continues; ``saved_tokens``, the words of all turns at and below it that need no second copy. ``ends`` has, for each
    conversation (``conv``), the smallest conversation (``node_conv``) and the ``depth`` of its last node.

    Turns are put in order, NULL first; turns with equal numbers are ordered by role, then by a hash of their text. NULL roles
    and texts are empty. Rows without a conversation id are left out, repeated rows are turns of their own. ``conversations``
    lists ids, so that those without turns count at depth 0; by default all have turns. An empty table gives no nodes.
    """
    rows = materialize(prefixes(turns, turns if conversations is None else conversations, id_col, turn_col, role_col, text_col))
    lengths = materialize(rows.groupBy("conv").agg(F.max("depth").alias("length")))
    seed = F.pmod(F.xxhash64("conv"), F.lit(SEED_SHARE)) == 0
    none = lengths.select("conv", F.lit(-1).cast("bigint").alias("known"), F.lit(None).cast(lengths.schema["conv"].dataType).alias("at"))
    segments = materialize(_segments(rows, lengths.where(seed), none))
    nodes, edges = _edges(rows, segments)
    later = lengths.where(~seed)
    exits = _exits(rows, nodes, edges, later) if edges.take(1) else none
    segments = materialize(segments.union(_segments(rows, later, exits)))
    return _expand(rows, segments, *_edges(rows, segments))


def _expand(rows: DataFrame, segments: DataFrame, nodes: DataFrame, edges: DataFrame) -> PrefixTrie:
    """Counts for every edge, from the conversations that pass its lower end, then one row for each node on it."""
    passing = materialize(rows.select("conv", F.col("depth").alias("bottom"), F.struct("a", "b").alias("bottom_hash"))
                          .join(edges.select("owner", "bottom", "bottom_hash"), ["bottom", "bottom_hash"]).select("conv", "owner", "bottom"))
    counts = passing.groupBy("owner", "bottom").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv").alias("smallest"))
    above = segments.select(F.col("conv").alias("owner"), "start", "parent")
    top = F.col("first") - 1
    placed = edges.join(above, "owner").select(
        "owner", "bottom", "first", "words", "words_so_far", F.when(top > F.col("start"), F.col("owner")).otherwise(F.col("parent")).alias("up"))
    children = placed.where("up IS NOT NULL").groupBy(F.col("up").alias("owner"), (top).alias("bottom")).agg(F.count(F.lit(1)).alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("words")
    lower = Window.partitionBy("owner").orderBy(F.desc("bottom"))
    counted = materialize(placed.join(counts, ["owner", "bottom"]).join(children, ["owner", "bottom"], "left")
                          .withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "own_saved": F.sum(saved).over(lower)}))
    # A conversation that passes another's edge adds all that it owns, which lies below; the owner adds what it has from there on.
    owned = counted.groupBy(F.col("owner").alias("conv")).agg(F.max("own_saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = passing.join(owned, "conv", "left").groupBy("owner", "bottom").agg(
        F.sum(F.when(F.col("conv") != F.col("owner"), F.coalesce("saved", F.lit(0))).otherwise(0)).alias("others_saved"),
        F.coalesce(F.sum("leaves"), F.lit(0)).alias("n_leaves"))
    smallest = counts.select(F.col("owner").alias("up"), F.col("bottom").alias("top"), F.col("smallest").alias("up_smallest"))
    whole = counted.withColumn("top", top).join(below, ["owner", "bottom"]).join(smallest, ["up", "top"], "left").select(
        "owner", "bottom", "first", "smallest", "up_smallest", "n_convs", "n_children", "n_leaves",
        F.col("words_so_far").alias("to_bottom"), (F.col("own_saved") + F.col("others_saved") - saved).alias("saved_below"))
    inner = F.col("depth") < F.col("bottom")
    listed = nodes.join(whole, ["owner", "bottom"]).select(
        F.col("smallest").alias("conv"), "depth",
        F.when(F.col("depth") == 0, None).when(F.col("depth") > F.col("first"), F.col("smallest")).otherwise(F.col("up_smallest")).alias("parent_conv"),
        "n_convs", F.when(inner, F.lit(1)).otherwise(F.col("n_children")).cast("bigint").alias("n_children"), "n_leaves",
        (F.col("saved_below") + (F.col("n_convs") - 1) * (F.col("to_bottom") - F.col("words_so_far") + F.col("words"))).alias("saved_tokens"))
    last = segments.select("conv", F.when(F.col("stop") > F.col("start"), F.col("conv")).otherwise(F.col("parent")).alias("owner"),
                           F.col("stop").alias("bottom"))
    ends = last.join(counts, ["owner", "bottom"]).select("conv", F.col("smallest").alias("node_conv"), F.col("bottom").alias("depth"))
    return PrefixTrie(listed, ends)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order, those of one node joined to one text for each batch."""
    for batch in batches:
        rows = list(zip(*[c.to_pylist() for c in batch.columns]))
        first = [i for i, r in enumerate(rows) if not i or rows[i - 1][:2] != r[:2]]
        out = [(*rows[i][:3], ",".join(str(r[2]) for r in rows[i:j])) for i, j in zip(first, [*first[1:], len(rows)])]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node_conv", "depth", "conv", "listed"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's list, taken in part by part."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([digest.hexdigest()])],
                                          names=["node_conv", "depth", "ends_sha256"])

    for batch in batches:
        for conv, depth, _, listed in zip(*[c.to_pylist() for c in batch.columns]):
            if (conv, depth) == node:
                digest.update(b",")
            else:
                if node:
                    yield row()
                node, digest = (conv, depth), hashlib.sha256()
            digest.update(listed.encode())
    if node:
        yield row()


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in parallel first, so the task that takes in a node's list reads few rows, however many end there.
    """
    key = ["node_conv", "depth", "conv"]
    parts = map_batches(ends.select(key).repartitionByRange(*key).sortWithinPartitions(*key), _listed,
                        "node_conv bigint, depth bigint, conv bigint, listed string")
    return map_batches(parts.repartition("node_conv", "depth").sortWithinPartitions(*key), _digest,
                       "node_conv bigint, depth bigint, ends_sha256 string")
