"""Interleaving of sources to target weights by fair block scheduling.

Each source's documents form blocks. If all sources advanced at once, each at its weight, block i of a source with weight w would
begin at time i / w and end at time (i + 1) / w. Every slot goes to the block that ends first among those that have begun. At any
point of the order, each source is then less than one block away from its exact share, however long the order is. When a source
runs out, the others go on with their weights in proportion.

The schedule has one number for each block and is made in pieces, so the memory it needs does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import accumulate, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import with_surrogate_key
from strata.session import materialize

REST = "\x00rest"
# Slots are listed for this many blocks of a source at once, and stored after this many lists.
RUN = 256
PIECE = 8192
SLOTS = "__of string, __run bigint, __slots array<bigint>"


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[str]:
    """The source of each slot, until all blocks are placed."""
    finish = sorted(((n / weights[s], weights[s]) for s, n in blocks.items()), reverse=True)
    # When each source would end, and the weight of all sources until then; the next to end comes last.
    ends = list(zip((end for end, _ in finish), accumulate(w for _, w in finish)))
    now, done = 0.0, dict.fromkeys(blocks, 0)
    begun, waiting = sorted((1 / weights[s], s) for s in blocks), []
    for _ in range(sum(blocks.values())):
        while waiting and (not begun or waiting[0][0] <= now * (1 + 1e-12)):
            s = heappop(waiting)[1]
            heappush(begun, ((done[s] + 1) / weights[s], s))
        s = heappop(begun)[1]
        yield s
        done[s] += 1
        if done[s] < blocks[s]:
            heappush(waiting, (done[s] / weights[s], s))
        left = 1.0
        while ends and (ends[-1][0] - now) * ends[-1][1] <= left:
            end, active = ends.pop()
            now, left = end, left - (end - now) * active
        if ends:
            now += left / ends[-1][1]


def slot_lists(order: Iterator[str]) -> Iterator[tuple[str, int, list[int]]]:
    """(source, run, slots): the slots of ``RUN`` consecutive blocks of a source, fewer at its end."""
    runs: dict[str, tuple[int, list[int]]] = {}
    for slot, s in enumerate(order):
        run, slots = runs.setdefault(s, (0, []))
        slots.append(slot)
        if len(slots) == RUN:
            yield s, run, slots
            runs[s] = (run + 1, [])
    yield from ((s, run, slots) for s, (run, slots) in runs.items() if slots)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_docs: int = 16, source_col: str = "source",
                name: str = "mix_order") -> DataFrame:
    """``docs`` with ``name`` added: sorted by it, sources alternate in blocks of ``block_docs`` at their target weights.

    ``weights`` maps sources to positive target weights; sources it does not name, and NULL, share one weight equal to their
    mean. Without weights, a source's target is the square root of its number of documents, which lifts small sources. Every
    document is placed exactly once, repeated rows too; the order within a source is by hash. An existing column ``name`` is
    replaced, and an empty table gives no rows.

    Documents are numbered in parallel, so a source that holds most rows is spread over all tasks.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col(f"`{source_col}`").cast("string"), F.lit(REST))
    kept = [c for c in docs.columns if c != name]
    stream = source if weights is None else F.when(source.isin([s for s, w in weights.items() if w > 0]), source).otherwise(F.lit(REST))
    keyed = docs.select(*[F.col(f"`{c}`") for c in kept], stream.alias("__stream"), F.xxhash64(*[F.col(f"`{c}`") for c in kept]).alias("__hash"))
    numbered = with_surrogate_key(keyed, "__number", ["__stream", "__hash"])
    counts = {r["__stream"]: (r["n"], r["first"]) for r in numbered.groupBy("__stream").agg(
        F.count(F.lit(1)).alias("n"), F.min("__number").alias("first")).collect()}
    targets = {s: weights.get(s, sum(weights.values()) / len(weights)) if weights else n ** 0.5 for s, (n, _) in counts.items()}
    lists = slot_lists(schedule({s: -(-n // block_docs) for s, (n, _) in counts.items()}, targets))
    slots = materialize(spark.createDataFrame(list(islice(lists, PIECE)), SLOTS))
    while piece := list(islice(lists, PIECE)):
        slots = slots.unionByName(materialize(spark.createDataFrame(piece, SLOTS)))
    firsts = spark.createDataFrame([(s, first) for s, (_, first) in counts.items()], "__source string, __first bigint")
    number = F.col("__number") - F.col("__first")
    block = F.floor(number / block_docs)
    placed = numbered.join(F.broadcast(firsts), F.col("__stream") == F.col("__source")).withColumn("__at", F.floor(block / RUN))
    slot = F.get("__slots", (block % RUN).cast("int"))
    return (placed.join(slots, (F.col("__stream") == F.col("__of")) & (F.col("__at") == F.col("__run")))
            .select(*[F.col(f"`{c}`") for c in kept], (slot * block_docs + number % block_docs).cast("bigint").alias(name)))
