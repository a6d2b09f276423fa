"""Source divergence on small invented documents against a direct count of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from strata.llm.divergence import source_divergence, term_parts

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id bigint, text string, lang string, source string, term string, n int"


def _terms(text: str) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def _expected(rows, min_texts: int, top: int) -> list[tuple]:
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = _terms(text or "")
        counts[lang or "", source or ""].update(words)
        texts[lang or ""].update(set(words))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in texts[lang].items() if n >= min_texts]
        sources = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(c: Counter) -> dict[str, int]:
            size = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // size for t in kept}

        def gap(x: int, y: int) -> int:
            return (x - y) ** 2 // (x + y)

        own, all_of = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, p in own.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-gap(p[t], all_of[t]), t.encode()) for t in kept if sources[s][t] and p[t] > all_of[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_equals_a_direct_count(spark):
    rng = random.Random(3)
    words = ["the", "The", "été", "naïve", "a1b", "x_y", "ÉTÉ", *["w" + "abcdefghij"[k % 10] * (k // 10 + 1) for k in range(60)]]
    rows = [(k, " ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "fr"]), rng.choice(["big", "big", "s1", "s2", None]), "clash", 1)
            for k in range(150)]
    rows += [(200, None, None, None, None, None), (201, "", "en", "empty", None, 0), (202, "12 34 --", "de", "digits", "", 0),
             (203, "rare", "de", "other", "", 0), rows[3], rows[3], (204, "the " * 30_000, "en", "long", "", 0)]
    got = source_divergence(spark.createDataFrame(rows, DOCS).repartition(4), min_texts=5, top_terms=4)
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, 5, 4)
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_long_texts_are_split_between_terms():
    text = ("Été ab,cd " * 50 + "x" * 400 + " end").encode()
    for size in (1, 7, 64, 10_000):
        assert [t.decode() for part in term_parts(text, size) for t in part] == _terms(text.decode())
