"""The conversation trie on invented chats against a dictionary of all their prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from strata.llm.prefix_trie import build_trie, end_digests

TURNS = "conv_id bigint, turn bigint, role string, text string, depth int, owner string"


def _expected(chats: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(chats):
        for depth in range(len(chats[conv]) + 1):
            members[tuple(chats[conv][:depth])].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].split()) if p else 0)
        out[members[p][0], len(p)] = (members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), leaves[p], saved[p])
    return out


def test_nodes_equal_a_dictionary_of_prefixes(spark):
    rng = random.Random(6)
    # Made-up chats: shared starts, exact copies, chats that stop where others go on, and long ones.
    chats = {c: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "how are you", ""])) for _ in range(rng.randint(1, 6))] for c in range(150)}
    long = [("user", f"turn {k}") for k in range(90)]
    chats |= {200 + c: long[:90 - c * c] + [("user", "bye")] * (c % 3) for c in range(9)}
    chats |= {300 + c: chats[4] for c in range(40)}
    rows = [(c, 10 * k, r or None, x or None, 1, "clash") for c, turns in chats.items() for k, (r, x) in enumerate(turns)]
    rows.append((None, 0, "user", "no conversation", 0, ""))
    ids = spark.createDataFrame([(c,) for c in [*chats, 998, 999]], "conv_id bigint")
    trie = build_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids)
    everything = chats | {998: [], 999: []}
    got = {(r["conv"], r["depth"]): (r["parent_conv"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"]) for r in trie.nodes.collect()}
    assert got == _expected(everything)

    ends = defaultdict(list)
    for conv in sorted(everything):
        ends[tuple(everything[conv])].append(conv)
    assert {(r[0], r[1]): r[2] for r in end_digests(trie.ends).collect()} == {
        (min(c for c in everything if tuple(everything[c][:len(p)]) == p), len(p)): hashlib.sha256(",".join(map(str, m)).encode()).hexdigest()
        for p, m in ends.items()}


def test_null_turns_come_first_and_empty_tables_give_no_nodes(spark):
    rows = [(1, 1, "user", "b", 0, ""), (1, None, "user", "a", 0, ""), (2, 5, "user", "a", 0, ""), (2, 5, "user", "a", 0, "")]
    nodes = build_trie(spark.createDataFrame(rows, TURNS)).nodes
    assert sorted((r["conv"], r["depth"], r["n_convs"]) for r in nodes.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 1), (2, 2, 1)]
    empty = build_trie(spark.createDataFrame([], TURNS))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0
