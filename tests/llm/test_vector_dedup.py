"""Near-duplicate vectors on small random vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm.vector_dedup import calibrate, near_duplicates

SCHEMA = "vec_id bigint, embedding array<float>, `group` string, row int"


def _expected(rows, min_cosine: float) -> dict[int, tuple[int, int]]:
    out = {i: (0, i) for i, *_ in rows}
    usable = [(i, np.array(v, float)) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: {j for j, w in usable if i != j and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= min_cosine} for i, v in usable}
    for start in sorted(links):
        if out[start][1] == start:
            reached, open_ = {start}, [start]
            while open_:
                more = links[open_.pop()] - reached
                reached |= more
                open_ += more
            for i in reached:
                out[i] = len(links[i]), min(reached)
    return out


def _near(rng, v: np.ndarray, angle: float) -> np.ndarray:
    side = rng.standard_normal(len(v))
    side -= side @ v / (v @ v) * v
    return np.cos(angle) * v / np.linalg.norm(v) + np.sin(angle) * side / np.linalg.norm(side)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    middle = rng.standard_normal(24)
    vectors = [*rng.standard_normal((150, 24)), *[_near(rng, middle, a) for a in np.linspace(0, 0.24, 220)],
               *[3 * _near(rng, _near(rng, middle, 0.3), 0.05) for _ in range(40)], *[middle] * 30]
    found = [(int(i), [float(x) for x in np.float32(v)]) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [None], [1.0] * 23 + [float("nan")], [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    return [(i, v, "clash", 0) for i, v in found + [(1000 + k, v) for k, v in enumerate(odd)]]


def test_links_and_components_equal_brute_force(spark, rows):
    got = {r[0]: (r[1], r[2]) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), 0.95, recall=0.9999).collect()}
    want = _expected(rows, 0.95)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)  # nothing below the limit is linked
    found, wanted = sum(n for n, _ in got.values()), sum(n for n, _ in want.values())
    assert found >= 0.999 * wanted
    assert [got[k] for k in range(1000, 1006)] == [(0, k) for k in range(1000, 1006)]
    assert got[1006] == got[1007] == (1, 1006)
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.99 * len(want)


def test_pairs_at_the_limit_are_found_with_the_stated_recall(spark):
    rng = np.random.default_rng(8)
    pairs = [(v, _near(rng, v, np.arccos(0.9501))) for v in rng.standard_normal((1500, 32))]
    rows = [(2 * k + side, [float(x) for x in pair[side]]) for k, pair in enumerate(pairs) for side in (0, 1)]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 0.95, recall=0.98)
    assert got.where("n_links = 1").count() / len(rows) >= 0.97


def test_empty_table_and_calibration(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    small, large = calibrate(1000, 0.95, 0.99), calibrate(10**9, 0.95, 0.99)
    assert small[1] < large[1] < 500 and small[2] > 1 and large[2] > 1
