"""Stages of the corpus pipeline on small rows made up for these tests."""

from __future__ import annotations

import random
from pathlib import Path

import corpus_pipeline
from strata.session import checkpoint_dir


def test_packed_sequences_follow_the_source_weights(spark):
    # Invented words, a set for each source, so that similarity alone would put each source in a place of its own.
    rng = random.Random(6)
    words = {s: ["".join(rng.choices("abcdefgh", k=4)) for _ in range(5)] for s in ("big", "small")}
    sources = ["small" if k % 5 == 0 else "big" for k in range(4000)]
    rows = [(k, " ".join(rng.choices(words[s], k=12)), "en", s, 0) for k, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").where("start = 0").orderBy("sequence_id", "offset").collect()
    order = [sources[p.doc_id] for p in pieces]
    assert len(order) == 4000
    for end in (1024, 2048):  # weights are square roots of 3200 and 800 documents, so 2 to 1
        assert abs(order[:end].count("small") - end / 3) <= 16


def test_one_row_of_each_group_of_copies_stays(spark):
    # Invented words; ids are missing or repeated on purpose.
    rng = random.Random(7)
    a, b, c = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(3))
    rows = [(None, a), (None, a), (3, a), (3, a), (None, b), (None, b), (3, c), (5, None), (None, "")]
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(3, a), (None, b), (3, c), (5, None), (None, "")], key=str)


def test_a_stage_removes_the_copies_of_the_one_before(spark, tmp_path):
    # Invented words in lines of their own.
    rng = random.Random(8)
    texts = ["\n".join(" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(8)) for _ in range(6)]
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    folder = Path(checkpoint_dir(spark).removeprefix("file:")) / "tables"
    kept = set(folder.glob("*"))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        before = set(folder.glob("*")) - kept
        result = stage(spark, docs, "")
        assert not before & set(folder.glob("*"))
        result.write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
    assert docs.count() == 6
