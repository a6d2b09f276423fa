"""Near-duplicate vectors by counting collisions on sorted projections.

Every vector is projected on many random lines. In each of these tables the vectors are sorted along the line, apart for each
cell that the signs of further projections make, and a vector collides with those in a window centred on it. Vectors of high
cosine collide often, others hardly ever. The count of collisions that a pair at the wanted cosine reaches with the wanted
recall is worked out beforehand, and only pairs that reach it are verified.

Copies of one vector would collide with each other in pairs without end. So vectors are gathered first in snug groups, whose
members are all near their centre and hence near each other. Windows then meet groups instead of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tasks import map_batches
from strata.operators.keys import with_surrogate_key
from strata.session import materialize

# Half a window covers this many standard deviations of the gap between two vectors at the wanted cosine.
WINDOW = 1.28
# Tables are added until a pair at the wanted cosine can expect this many collisions; cells hold about CELL_GROUPS groups.
EXPECTED_COLLISIONS, CELL_GROUPS = 10, 8
# Vectors compared with each other at once when groups are formed or members verified.
CHUNK = 1024
# Angles closer than this to a bound are verified instead.
SLACK = 1e-9
_GROUPS = "item bigint, group bigint, center binary, radius double, size bigint"


def calibrate(groups: int, min_cosine: float, recall: float) -> tuple[int, int, int]:
    """(signs, tables, count): of pairs at ``min_cosine``, the share ``recall`` or more collides in ``count`` of the tables.

    The chances hold for any data, as the lines are random: a sign is equal with 1 - angle / pi, and the gap on a line is normal.
    """
    signs = max(1, math.ceil(math.log2(max(2, groups) / CELL_GROUPS)))
    chance = (1 - math.acos(min_cosine) / math.pi) ** signs * math.erf(WINDOW / math.sqrt(2))
    tables = math.ceil(EXPECTED_COLLISIONS / chance)
    missed, count = (1 - chance) ** tables, 1
    while missed + (more := math.comb(tables, count) * chance ** count * (1 - chance) ** (tables - count)) <= 1 - recall:
        missed, count = missed + more, count + 1
    return signs, tables, count


def _by_width(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) of the vectors of each length, which come as bytes."""
    sizes = np.asarray(vectors.cast(pa.large_binary()).to_pandas().str.len(), dtype=np.int64)
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        yield places, np.frombuffer(b"".join(vectors.take(pa.array(places)).to_pylist()), "<f8").reshape(len(places), -1)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = []
        for vector in batch.column(1):
            v = np.array(vector.as_py(), dtype="<f8")
            v = v / np.abs(v).max()
            units.append((v / np.linalg.norm(v)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], names=["row", "unit"])


def _angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def _snug(center: np.ndarray, radius: np.ndarray, size: np.ndarray, widest: float) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(members, centre, radius) of groups within half of the angle ``widest`` of their centre; what is left over stays alone."""
    near = _angles(center, center) <= widest
    free = np.ones(len(center), dtype=bool)
    degree = near.sum(axis=1)
    for i in np.argsort(-degree, kind="stable"):
        if degree[i] < 2:
            break
        members = np.flatnonzero(free & near[i]) if free[i] else ()
        if len(members) < 2:
            continue
        middle = size[members] @ center[members]
        middle = middle / max(np.linalg.norm(middle), SLACK)
        reach = _angles(middle[None], center[members])[0] + radius[members]
        members, reach = members[reach <= widest / 2 - SLACK], reach[reach <= widest / 2 - SLACK]
        if len(members) > 1:
            free[members] = False
            yield members, middle, float(reach.max())


def _gather(groups: DataFrame, widest: float, turn: int) -> DataFrame:
    """The snug group of every item, where neighbours in the order of a few random signs and a line are looked at together."""
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, line = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for places, units in _by_width(batch.column(1)):
                along = units @ np.random.default_rng([turn, units.shape[1]]).standard_normal((units.shape[1], 9))
                place[places] = (units.shape[1] << 8) + (along[:, 1:] > 0) @ (1 << np.arange(8))
                line[places] = along[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place), pa.array(line)], names=[*batch.schema.names, "place", "line"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), CHUNK):
                batch = whole.slice(start, CHUNK)
                item, radius, size = (batch.column(k).to_numpy() for k in (0, 2, 3))
                group, center, reach, total = item.copy(), batch.column(1).to_pylist(), radius.copy(), size.copy()
                for places, units in _by_width(batch.column(1)):
                    for members, middle, widest_reach in _snug(units, radius[places], size[places], widest):
                        at = places[members]
                        head, group[at] = at[0], item[at[0]]
                        center[head], reach[head], total[head] = middle.astype("<f8").tobytes(), widest_reach, size[at].sum()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item), pa.array(group), pa.array([c if g == i else None for c, g, i in zip(center, group, item)], pa.binary()),
                     pa.array(reach), pa.array(total)], names=["item", "group", "center", "radius", "size"])

    placed = map_batches(groups.select("group", "center", "radius", "size"), order,
                         "group bigint, center binary, radius double, size bigint, place bigint, line double")
    ordered = placed.repartitionByRange("place", "line", "group").sortWithinPartitions("place", "line", "group")
    return materialize(map_batches(ordered.drop("place", "line"), merge, _GROUPS))


def _project(units: DataFrame, signs: int, tables: int, width: float) -> DataFrame:
    """(line, cell, group, low, high): where the members of each group lie in every table, as intervals shorter than a window."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column(0).to_numpy()
            for places, vectors in _by_width(batch.column(1)):
                dims = vectors.shape[1]
                for table in range(tables):
                    along = vectors @ np.random.default_rng([table, dims, signs]).standard_normal((dims, signs + 1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(places), (dims << 20) + table)), pa.array((along[:, 1:] > 0) @ (1 << np.arange(signs))),
                         pa.array(group[places]), pa.array(along[:, 0])], names=["line", "cell", "group", "at"])

    found = map_batches(units.select("group", "unit"), lines, "line bigint, cell bigint, group bigint, at double")
    return found.groupBy("line", "cell", "group", F.floor(F.col("at") / (width / 4)).alias("part")).agg(
        F.min("at").alias("low"), F.max("at").alias("high")).drop("part")


def _collide(placed: DataFrame, width: float) -> DataFrame:
    """(a, b, line): groups with members in each other's windows."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64), np.empty((2, 0))
        for batch in batches:
            keys = np.hstack([held[0], [batch.column(k).to_numpy() for k in range(3)]])
            spans = np.hstack([held[1], [batch.column(k).to_numpy() for k in (3, 4)]])
            seen, count = held[0].shape[1], keys.shape[1]
            new_cell = np.append(True, (keys[:2, 1:] != keys[:2, :-1]).any(axis=0))
            cell = np.cumsum(new_cell) * 1e6  # lies far beyond any place on a line, so windows end with their cell
            stops = np.searchsorted(cell + spans[0], cell + spans[1] + width, side="right")
            starts = np.maximum(np.arange(count) + 1, seen)
            sizes = np.maximum(0, stops - starts)
            ends = np.cumsum(sizes)
            first = 0
            while first < count:  # at most about a million pairs at a time
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + 1_000_000, side="right")))
                some = sizes[first:last]
                i = np.repeat(np.arange(first, last), some)
                j = np.arange(len(i)) - np.repeat(np.cumsum(some) - some, some) + np.repeat(starts[first:last], some)
                pairs = np.stack([np.minimum(keys[2, i], keys[2, j]), np.maximum(keys[2, i], keys[2, j]), keys[0, i]])
                pairs = np.unique(pairs[:, pairs[0] < pairs[1]], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs], names=["a", "b", "line"])
                first = last
            keep = (cell == cell[-1]) & (spans[1] + width >= spans[0][-1]) if count else np.zeros(0, bool)
            held = keys[:, keep], spans[:, keep]

    ordered = placed.repartition("line", "cell").sortWithinPartitions("line", "cell", "low")
    return map_batches(ordered, windows, "a bigint, b bigint, line bigint")


def _compare(pairs: DataFrame, groups: DataFrame, min_cosine: float) -> DataFrame:
    """Pairs of groups that can link, with their sizes; ``sure`` if all members of one link with all of the other."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sure, open_ = np.zeros(len(batch), bool), np.zeros(len(batch), bool)
            for places, first in _by_width(batch.column(2)):
                second = np.frombuffer(b"".join(batch.column(3).take(pa.array(places)).to_pylist()), "<f8").reshape(first.shape)
                cosine = np.einsum("ij,ij->i", first, second)
                reach = batch.column(4).to_numpy()[places]
                angle, widest = np.arccos(np.clip(cosine, -1, 1)), math.acos(min_cosine)
                sure[places] = np.where(reach > 0, angle + reach <= widest - SLACK, cosine >= min_cosine)
                open_[places] = (reach > 0) & (angle - reach <= widest + SLACK) & ~sure[places]
            kept = pa.array(sure | open_)
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(kept) for k in (0, 1, 5, 6)] + [pa.array(sure).filter(kept)],
                                             names=["a", "b", "size_a", "size_b", "sure"])

    sides = [groups.select(F.col("group").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("center", "radius", "size")]) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select(
        "a", "b", "center_a", "center_b", (F.col("radius_a") + F.col("radius_b")).alias("reach"), "size_a", "size_b")
    return materialize(map_batches(both, judge, "a bigint, b bigint, size_a bigint, size_b bigint, sure boolean"))


def _verify_members(undecided: DataFrame, units: DataFrame, min_cosine: float) -> DataFrame:
    """(a, b, row, n): for groups that the bounds do not settle, how many members of the other group each member links with."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            group = whole.column(0).to_numpy()
            border = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
            for start, stop in zip(border[:-1], border[1:]):
                for at in range(start, stop, CHUNK):
                    part = whole.slice(at, min(CHUNK, stop - at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group[at:at + 1]), pa.array([part.column(1).to_numpy().tobytes()]),
                         pa.array([b"".join(part.column(2).to_pylist())])], names=["group", "rows", "units"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, rows_a, units_a, rows_b, units_b in zip(*[c.to_pylist() for c in batch.columns]):
                rows = [np.frombuffer(r, np.int64) for r in (rows_a, rows_b)]
                first, second = (np.frombuffer(u, "<f8").reshape(len(r), -1) for u, r in zip((units_a, units_b), rows))
                linked = first @ second.T >= min_cosine
                n = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
                row = np.concatenate(rows)[n > 0]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), a)), pa.array(np.full(len(row), b)), pa.array(row),
                                                  pa.array(n[n > 0])], names=["a", "b", "row", "n"])

    wanted = undecided.select(F.explode(F.array("a", "b")).alias("group")).distinct()
    members = units.join(wanted, "group", "left_semi").select("group", "row", "unit")
    blocks = materialize(map_batches(members.repartitionByRange("group", "row").sortWithinPartitions("group", "row"), pack,
                                     "group bigint, rows binary, units binary"))
    sides = [blocks.select(F.col("group").alias(s), F.col("rows").alias(f"rows_{s}"), F.col("units").alias(f"units_{s}")) for s in "ab"]
    meeting = undecided.select("a", "b").join(sides[0], "a").join(sides[1], "b").select("a", "b", "rows_a", "units_a", "rows_b", "units_b")
    return materialize(map_batches(meeting, count, "a bigint, b bigint, row bigint, n bigint"))


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.99, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(``id_col``, n_links, component_id) for every row: the vectors at a cosine of ``min_cosine`` or more, and the smallest
    id that such links reach.

    No pair below ``min_cosine`` is linked; of the pairs exactly at it the share ``recall`` is found, and more the nearer they
    are. Vectors that are NULL, empty or zero or hold a NULL or non-finite component link with nothing, nor do vectors of different
    lengths. Rows that repeat an id are vectors of their own. An empty table gives no rows.
    """
    v = F.col(f"`{vector_col}`")
    numbered = with_surrogate_key(vectors.select(F.col(f"`{id_col}`").alias("id"), v.alias("v")), "row", ["id"])
    valid = numbered.where(F.col("v").isNotNull() & F.exists("v", lambda x: x != 0) & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    units = materialize(map_batches(valid.select("row", F.col("v").cast("array<double>")), _units, "row bigint, unit binary"))

    widest = math.acos(min_cosine)
    groups = units.select(F.col("row").alias("group"), F.col("unit").alias("center"), F.lit(0.0).alias("radius"), F.lit(1).cast("bigint").alias("size"))
    member = units.select("row", F.col("row").alias("group"))
    before, left, turn = math.inf, groups.count(), 0
    while left < 0.9 * before:  # until another order brings few groups together
        found = _gather(groups, widest, turn)
        member = member.withColumnRenamed("group", "item").join(found.select("item", "group"), "item").select("row", "group")
        groups = found.where("center IS NOT NULL").drop("item")
        before, left, turn = left, groups.count(), turn + 1
    grouped = materialize(units.join(member, "row"))

    signs, tables, count = calibrate(left, min_cosine, recall)
    width = WINDOW * math.sqrt(2 - 2 * min_cosine)
    hits = _collide(_project(grouped, signs, tables, width), width)
    pairs = hits.groupBy("a", "b").agg(F.count_distinct("line").alias("hits")).where(F.col("hits") >= count).select("a", "b")
    compared = _compare(pairs, groups, min_cosine)
    sure, members = compared.where("sure"), _verify_members(compared.where("NOT sure"), grouped, min_cosine)

    by_group = (sure.select(F.col("a").alias("group"), F.col("size_b").alias("n"))
                .union(sure.select("b", "size_a")).union(groups.select("group", F.col("size") - 1)).groupBy("group").agg(F.sum("n").alias("in_groups")))
    by_row = members.groupBy("row").agg(F.sum("n").alias("in_members"))
    joined = connected_components(sure.select("a", "b").union(members.select("a", "b")))
    labelled = grouped.select("row", "group").join(joined.withColumnRenamed("node", "group"), "group", "left").withColumn(
        "label", F.coalesce("label", "group"))
    smallest = labelled.groupBy("label").agg(F.min("row").alias("first"))
    names = numbered.select(F.col("row").alias("first"), F.col("id").alias("component_id"))
    linked = labelled.join(smallest, "label").join(by_group, "group").join(by_row, "row", "left").join(names, "first").select(
        "row", (F.col("in_groups") + F.coalesce("in_members", F.lit(0))).alias("n_links"), "component_id")
    return numbered.select("row", "id").join(linked, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
