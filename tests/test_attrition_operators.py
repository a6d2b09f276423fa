"""Attrition operators on small rows built here, against brute-force computations in plain Python.

The employee rows are made up for the tests; they include NULL attributes, a department held by one row
and an outcome that never occurs in some groups.
"""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from strata.operators import drivers, measures
from strata.operators.cleanse import constant_columns, drop_constant_columns, with_ordinal
from strata.operators.influence import fit_influence_model, held_out_auc
from strata.operators.keys import extract_dimension

SCHEMA = "id int, dept string, level int, years int, ot string, left_ boolean"


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        dept = rnd.choice(["Sales", "R&D", "HR", None])
        level = rnd.choice([1, 1, 2, 3, None])
        years = rnd.randint(0, 12)
        ot = rnd.choice(["Yes", "No", "No"])
        p = 0.1 + 0.4 * (ot == "Yes") + 0.3 * (years <= 2)
        rows.append((i, dept, level, years, ot, rnd.random() < p))
    rows.append((n, "Legal", 2, 5, "No", False))
    return rows


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def _target():
    return F.col("left_")


def _share(a, b):
    return a / b if b else 0.0


def test_constant_columns_treat_null_as_a_value(spark):
    df = spark.createDataFrame([(1, None, "x", "a", 7), (2, None, "x", None, 7), (3, None, "x", "a", 7)],
                               "k int, all_null string, same string, with_null string, num int")
    assert constant_columns(df) == ["all_null", "same", "num"]
    kept, dropped = drop_constant_columns(df)
    assert kept.columns == ["k", "with_null"] and dropped == ["all_null", "same", "num"]


def test_ordinal_key_matches_exact_labels_only(spark):
    df = spark.createDataFrame([("Upto 5k",), ("15k+",), ("15K+",), (None,)], "slab string")
    out = with_ordinal(df, "slab", ["Upto 5k", "5k-10k", "10k-15k", "15k+"], "key").collect()
    assert [r["key"] for r in out] == [1, 4, None, None]


def test_extract_dimension_gives_dense_binary_order_keys(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,), ("b",)], "v string")
    dim, keyed = extract_dimension(df, "v", "v_key")
    assert sorted(dim.collect()) == sorted([(1, "B"), (2, "a"), (3, "b")])
    assert sorted(keyed.collect(), key=lambda r: (r.v is None, r.v)) == [
        ("B", 1), ("a", 2), ("b", 3), ("b", 3), (None, None)]


def test_rates_are_zero_for_an_empty_group(spark, people):
    out = measures.headline_measures(people, _target(), {"avg_years": "years"}, {"dept": "Nowhere"}).collect()[0]
    assert out["headcount"] == 0 and out["attrition_rate"] == 0.0 and out["avg_years"] is None


def test_level_profile_flags_peaks_against_present_neighbours(spark):
    rows = [(lv, i < k) for lv, k in [(1, 1), (2, 3), (4, 1), (5, 2)] for i in range(4)]
    df = spark.createDataFrame(rows, "lv int, y boolean").unionByName(
        spark.createDataFrame([(None, True)], "lv int, y boolean"))
    out = {r["lv"]: r["is_peak"] for r in measures.level_profile(df, "lv", F.col("y"), {}, {}).collect()}
    assert out == {1: False, 2: True, 4: False, 5: False}


def _brute_influencers(rows, cats, nums, min_rows):
    idx = {"dept": 1, "level": 2, "years": 3, "ot": 4}
    out = {}

    def score(inside, outside):
        if len(inside) < min_rows or len(outside) < min_rows:
            return None
        rate = _share(sum(r[5] for r in inside), len(inside))
        rest = _share(sum(r[5] for r in outside), len(outside))
        return len(inside), rate, rest, (rate / rest if rest != 0 else None)

    for f in cats:
        present = [r for r in rows if r[idx[f]] is not None]
        for v in sorted({r[idx[f]] for r in present}):
            s = score([r for r in present if r[idx[f]] == v], [r for r in present if r[idx[f]] != v])
            if s:
                out[(f, f"= {v}")] = s
    for f in nums:
        present = [r for r in rows if r[idx[f]] is not None]
        best = None
        for t in sorted({r[idx[f]] for r in present}):
            for d, order in (("<=", 0), (">", 1)):
                inside = [r for r in present if (r[idx[f]] <= t) == (d == "<=")]
                outside = [r for r in present if (r[idx[f]] <= t) != (d == "<=")]
                s = score(inside, outside)
                if s is None:
                    continue
                key = (-(s[3] if s[3] is not None else float("-inf")), t, order)
                if best is None or key < best[0]:
                    best = (key, f"{d} {t}", s)
        if best:
            out[(f, best[1])] = best[2]
    return out


def test_key_influencers_match_brute_force(spark, people):
    got = {(r.feature, r.condition): (r.rows, r.rate, r.rest_rate, r.lift)
           for r in drivers.key_influencers(people, _target(), ["dept", "ot"], ["level", "years"], 20).collect()}
    want = _brute_influencers(_rows(), ["dept", "ot"], ["level", "years"], 20)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_top_segments_match_brute_force(spark, people):
    rows = _rows()
    cuts = {f: c for (f, c) in _brute_influencers(rows, [], ["level", "years"], 20)}
    idx = {"dept": 1, "level": 2, "years": 3, "ot": 4}

    def label(f, r):
        v = r[idx[f]]
        if v is None:
            return None
        if f in cuts:
            d, t = cuts[f].split()
            holds = v <= int(t) if d == "<=" else v > int(t)
            return f"{f} {cuts[f]}" if holds else None
        return f"{f} = {v}"

    groups = {}
    for r in rows:
        for a, b in itertools.combinations(sorted(idx), 2):
            la, lb = label(a, r), label(b, r)
            if la and lb:
                groups.setdefault(f"{la} and {lb}", []).append(r[5])
    overall = sum(r[5] for r in rows) / len(rows)
    ranked = sorted(((s, len(v), sum(v) / len(v)) for s, v in groups.items() if len(v) >= 20),
                    key=lambda x: (-x[2], -x[1], x[0]))[:5]
    want = [(s, n, n / len(rows), rate, rate - overall) for s, n, rate in ranked]
    got = [tuple(r) for r in drivers.top_segments(people, _target(), ["dept", "ot"], ["level", "years"], 20, 5).collect()]
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2:] for g in got] == [pytest.approx(w[2:]) for w in want]


def test_decomposition_follows_the_highest_rate_and_stops_on_small_groups(spark, people):
    rows = _rows()
    idx = {"dept": 1, "level": 2, "ot": 4}
    dims = ["dept", "ot", "level"]
    scope, used, want = rows, [], []
    for level in (1, 2, 3):
        cands = []
        for d in dims:
            if d in used:
                continue
            values = {r[idx[d]] for r in scope}
            for v in values:
                members = [r for r in scope if r[idx[d]] == v]
                text = None if v is None else str(v)
                cands.append((d, text, len(members), sum(m[5] for m in members) / len(members), members))
        eligible = [c for c in cands if c[2] >= 60]
        winner = min(eligible, key=lambda c: (-c[3], c[0], (c[1] is not None, c[1] or ""))) if eligible else None
        want += [(level, c[0], c[1], c[2], c[3], c is winner, c[2] < 60) for c in cands]
        if winner is None:
            break
        used.append(winner[0])
        scope = winner[4]
    got = {(r.level, r.dimension, r.value): (r.rows, r.measure, r.chosen, r.small)
           for r in drivers.decompose(people, _target(), dims, depth=3, min_rows=60).collect()}
    assert got.keys() == {w[:3] for w in want}
    for w in want:
        assert got[w[:3]] == (w[3], pytest.approx(w[4]), w[5], w[6])
    for level in {k[0] for k in got}:
        assert sum(v[2] for k, v in got.items() if k[0] == level) <= 1


def test_segment_profile_shares(spark, people):
    rows = _rows()
    seg = [r for r in rows if r[4] == "Yes" and r[2] == 1]
    got = {(r.feature, r.value): (r.share_in, r.share_all)
           for r in drivers.segment_profile(people, {"ot": "Yes", "level": 1}, ["dept"]).collect()}
    for v in {r[1] for r in rows}:
        assert got[("dept", v)] == pytest.approx((_share(sum(r[1] == v for r in seg), len(seg)),
                                                  sum(r[1] == v for r in rows) / len(rows)))
    empty = drivers.segment_profile(people, {"ot": "Maybe"}, ["dept"]).collect()
    assert all(r.share_in == 0.0 for r in empty)


def test_influence_model_ranks_held_out_rows(spark, people):
    auc = held_out_auc(people, _target(), ["dept", "ot"], ["level", "years"])
    assert auc > 0.65
    terms = {(r.feature, r.term): r.coefficient
             for r in fit_influence_model(people, _target(), ["dept", "ot"], ["level", "years"]).terms().collect()}
    assert terms[("ot", "= Yes")] > terms[("ot", "= No")]
    assert terms[("years", "per unit")] < 0


def test_decomposition_in_a_fixed_order_splits_one_given_dimension_per_level(spark, people):
    rows = _rows()
    idx = {"dept": 1, "level": 2, "ot": 4}
    order = ["level", "dept", "ot"]
    scope, want = rows, []
    for level, d in enumerate(order, start=1):
        cands = []
        for v in {r[idx[d]] for r in scope}:
            members = [r for r in scope if r[idx[d]] == v]
            cands.append((d, None if v is None else str(v), len(members), sum(m[5] for m in members) / len(members),
                          members))
        eligible = [c for c in cands if c[2] >= 40]
        winner = min(eligible, key=lambda c: (-c[3], (c[1] is not None, c[1] or ""))) if eligible else None
        want += [(level, c[0], c[1], c[2], c[3], c is winner, c[2] < 40) for c in cands]
        if winner is None:
            break
        scope = winner[4]
    got = {(r.level, r.dimension, r.value): (r.rows, r.measure, r.chosen, r.small)
           for r in drivers.decompose(people, _target(), order, depth=3, min_rows=40, fixed_order=True).collect()}
    assert got.keys() == {w[:3] for w in want}
    for w in want:
        assert got[w[:3]] == (w[3], pytest.approx(w[4]), w[5], w[6])
