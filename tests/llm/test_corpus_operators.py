"""The corpus operators on small rows made up for these tests, against brute force, exact round trips or hand-worked values.

The rows include NULL texts and ids, empty texts, repeated rows, ties and long texts; empty tables are tried as well.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import encode, line_dedup, mixing, packing, page_text, passages, quality, shingle_join, token_counts, vector_search, warc
from strata.session import noted_copies

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, seed string, n int"


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented words: plain, copied, edited and sharing texts, with columns named like those the operators use inside."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "one two", "One  TWO", "word"]
    base = _words(rng, 120)
    for k in range(12):  # edited copies of one text
        copy = list(base)
        copy[9 * k] = "edited"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 3
    passage = " ".join(_words(rng, 60))
    texts += [" ".join(_words(rng, 40)) + "\n" + passage + "\n" + " ".join(_words(rng, 30)) for _ in range(6)]
    texts += [" ".join(_words(rng, rng.randint(60, 200))) for _ in range(15)] + ["x" * 30_000, " ".join(_words(rng, 9000))]
    out = [(k, t, "big" if k % 3 else f"s{k % 5}", "clash", k) for k, t in enumerate(texts)]
    return [*out, (None, texts[-3], None, None, None), out[7], out[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _shingles(text: str | None, k: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + k]) for i in range(len(words) - k + 1)) or frozenset([tuple(words)] if words else [])


def test_token_counts_equal_the_library_and_are_cached(spark, docs, rows, none, tmp_path):
    from tokenizers import Tokenizer

    file, cache = _tokenizer("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(file)
    expected = Counter((r[0], len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    for _ in range(2):
        got = token_counts.count_tokens(docs, file, cache).select("doc_id", "n_tokens").collect()
        assert Counter(tuple(r) for r in got) == expected
    assert spark.read.parquet(cache).count() == len({r[1] or "" for r in rows})
    assert token_counts.count_tokens(none, file, cache).count() == 0


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_texts_are_encoded_at_once_and_each_piece_only_once(file, monkeypatch):
    # Made up for this test: every kind of white space, and a special string inside a text.
    from tokenizers import Tokenizer

    gaps = ["\n", " \n", "\x85", "\xa0", "\u2003 ", "\u3000", "\t\t", "  "]
    texts = ["", " ", *[f"é{gap}Tea, it's 12{gap}é{gap}" for gap in gaps], "a <|endoftext|> b", "x" * 3000]
    library = Tokenizer.from_file(_tokenizer(file))
    encoder = encode.PieceEncoder(Path(_tokenizer(file)).read_text(encoding="utf-8"))
    for _ in range(2):
        ids, ends = encoder.ids(pa.array(texts * 3, pa.large_string()))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts] * 3
        monkeypatch.setattr(encoder, "_encode", lambda pieces: [] if not pieces else pytest.fail("encoded again"))


def test_components_equal_brute_force(docs, rows, none):
    sets = [_shingles(r[1], 4) for r in rows]
    parent = list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[root(i)].append(r[0])
    smallest = {g: min((i for i in ids if i is not None), default=None) for g, ids in groups.items()}
    expected = Counter((r[0], len(sets[i]), smallest[root(i)]) for i, r in enumerate(rows))
    assert Counter(tuple(r) for r in shingle_join.jaccard_components(docs, 4, 85).collect()) == expected
    assert shingle_join.jaccard_components(none).count() == 0


def test_whole_sets_are_made_only_for_texts_still_to_be_compared(spark, monkeypatch):
    draw = random.Random(5)
    words = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) for n in [60] * 8 + [200] * 40]
    texts = [f"{words[k % 8]} {own}" for k, own in enumerate(words[8:])]  # five texts each share a passage
    texts.append(texts[3] + " and more")  # the only one that is similar to another
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    compared = []
    similar = shingle_join.similar
    monkeypatch.setattr(shingle_join, "similar", lambda pairs, sets, least: compared.append(sets.count()) or similar(pairs, sets, least))
    found = {r.doc_id: r.component_id for r in shingle_join.jaccard_components(docs, 4, 85).collect()}
    assert found == {k: 3 if k == 40 else k for k in range(41)}
    assert compared and max(compared) <= 6  # the similar pair and the four that share its passage


def test_whole_sets_are_not_made_for_blocks_that_parities_rule_out(spark, monkeypatch):
    # Made-up words: six edited copies of one text, and thirty unlike texts that each share one passage with all of them.
    draw = random.Random(8)
    passage, own, *others = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) for n in [60, 200] + [200] * 30]
    texts = [f"{passage} {own} end{k}" for k in range(6)] + [f"{passage} {other}" for other in others]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    made = []
    build = shingle_join._sets
    monkeypatch.setattr(shingle_join, "_sets", lambda source, classes, width: made.append(classes.count()) or build(source, classes, width))
    found = {r.doc_id: r.component_id for r in shingle_join.jaccard_components(docs, 4, 85).collect()}
    assert found == {k: 0 if k < 6 else k for k in range(36)}
    assert made == [6, 0]


def test_pairs_that_parities_rule_out_are_never_rows(spark):
    rng = np.random.default_rng(7)
    whole = [rng.integers(0, 2**63, 100, np.uint64) for _ in range(40)]  # class 0 is like 1, which lacks 5 of its shingles
    whole[1] = whole[0][5:]
    parities = spark.createDataFrame([(k, bytearray(shingle_join._parity(w))) for k, w in enumerate(whole)], "class bigint, parity binary")
    members = spark.createDataFrame([(k, len(w), 7) for k, w in enumerate(whole) if k], "class bigint, n bigint, block bigint")
    opened = spark.createDataFrame([(0, 100, 7)], "class bigint, n bigint, block bigint")
    joined = Counter()
    run, shingle_join.map_batches = shingle_join.map_batches, lambda df, *rest: joined.update(rows=df.count()) or run(df, *rest)
    try:
        found = shingle_join._likely_members(opened, members, parities, 85).collect()
    finally:
        shingle_join.map_batches = run
    assert [tuple(r) for r in found] == [(0, 1)] and joined["rows"] == 1


def test_quality_measures_and_verdicts(spark, docs, none):
    rng = random.Random(2)
    good = [(k, " ".join(_words(rng, 80)) + ".") for k in range(60)]
    junk = [(100 + k, " ".join(w + "***" for w in _words(rng, 80))) for k in range(8)]
    judged = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(good + junk, "doc_id bigint, text string")).collect()}
    assert all(judged[k].kept for k, _ in good) and not any(judged[k].kept for k, _ in junk)
    one = quality.text_measures(spark.createDataFrame([("a b c a b c #\n\na b\na b",)], "text string")).first()
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (11, 11, 1, 1, 6)
    assert quality.judge_quality(docs).count() == docs.count() and quality.judge_quality(none).count() == 0


def test_good_votes_outweigh_a_weak_bad_one(spark):
    # Invented texts: symbols mark the bad ones, while short lines stand in good texts as well.
    rng = random.Random(12)
    plain = [" ".join(_words(rng, 90)) for _ in range(300)]
    verses = ["\n".join(" ".join(_words(rng, 8)) for _ in range(10)) for _ in range(20)]
    junk = [" ".join(w + "$$$" for w in _words(rng, 90)) for _ in range(20)]
    broken = ["\n".join(" ".join(w + "$$$" for w in _words(rng, 8)) for _ in range(10)) for _ in range(5)]
    df = spark.createDataFrame(list(enumerate(plain + verses + junk + broken)), "doc_id bigint, text string")
    bad_votes = quality.text_measures(df).where("n_words < 12 * n_lines").count()
    kept = {r.doc_id for r in quality.judge_quality(df).where("kept").collect()}
    assert bad_votes == 25 and kept == set(range(320))


def test_sources_stay_within_a_block_of_their_share(spark, docs, none):
    given = spark.createDataFrame([(k, "abc"[min(2, k % 7)]) for k in range(1400)], "doc_id bigint, source string")
    weights = {"a": 5.0, "b": 3.0, "c": 2.0}
    order = [r.source for r in mixing.mix_sources(given, weights, block_docs=1).orderBy("mix_order").collect()]
    assert len(order) == 1400
    seen, total = Counter(), Counter(order)
    for place, source in enumerate(order, 1):
        seen[source] += 1
        assert all(abs(seen[s] - w / 10 * place) < 1.01 for s, w in weights.items())
        if seen[source] == total[source]:
            break
    placed = mixing.mix_sources(docs).collect()
    assert len(placed) == len({r.mix_order for r in placed}) == docs.count()
    assert mixing.mix_sources(none).count() == 0


def _repeated(rows) -> Counter:
    """(id, start, end) of the passages of 50 words and more, by brute force."""
    texts = {(r[0], r[1] or "") for r in rows}
    places = defaultdict(set)
    for t in texts:
        words = WORD.findall(t[1])
        for k in range(len(words) - 49):
            places[tuple(words[k:k + 50])].add(t)
    expected = Counter()
    for t in texts:
        words, spans = WORD.findall(t[1]), []
        for k in range(len(words) - 49):
            if len(places[tuple(words[k:k + 50])]) > 1:
                if spans and k <= spans[-1][1]:
                    spans[-1][1] = k + 50
                else:
                    spans.append([k, k + 50])
        expected.update((t[0], a, b) for a, b in spans)
    return expected


@pytest.mark.parametrize("sizes", [{f"s{k:02}": 1500 + 37 * k for k in range(19)} | {"big": 17_000}, {f"s{k:02}": 100 + 5 * k for k in range(90)}],
                         ids=["one large source", "many sources"])
def test_long_orders_follow_uneven_weights(spark, sizes):
    given = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, n int").selectExpr("source", "explode(sequence(1, n)) AS doc_id")
    order = [r.source for r in mixing.mix_sources(given, block_docs=1).orderBy("mix_order").collect()]
    assert Counter(order) == sizes
    total, seen = sum(n ** 0.5 for n in sizes.values()), Counter()
    for place, source in enumerate(order, 1):
        seen[source] += 1
        assert all(abs(seen[s] - n ** 0.5 / total * place) < 1.01 for s, n in sizes.items())
        if seen[source] == sizes[source]:
            break
    assert place > len(order) / 2


def test_repeated_passages_equal_brute_force(docs, rows, none):
    assert Counter(tuple(r) for r in passages.repeated_passages(docs).collect()) == _repeated(rows)
    assert passages.repeated_passages(none).count() == 0


def test_passages_are_found_where_all_documents_share_their_end(spark):
    # Invented words: 40 words stand in every text, and pairs of texts also share the 15 words before them.
    rng = random.Random(8)
    common, texts = _words(rng, 40), []
    for _ in range(150):
        before = _words(rng, 15)
        texts += [" ".join([*_words(rng, 30), *before, *common, *_words(rng, 30)]) for _ in range(2)]
    rng.shuffle(texts)
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    expected = _repeated(enumerate(texts))
    assert len(expected) == 300 and Counter(tuple(r) for r in found.collect()) == expected


def test_page_text_on_pages_unlike_the_training_examples(spark):
    pages = [("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>Tea &amp; milk</h1><p>First\n  part"
              "<p>Go.</p><script>x('</p>')</script></article><div class='comments'><p>Nice words from a happy reader of this page.</p></div>"
              "<footer>&copy; Us</footer></body></html>", "Tea & milk\n\nFirst part\n\nGo."), (None, ""), ("", ""), ("<p", "")]
    df = spark.createDataFrame([(k, html, "old") for k, (html, _) in enumerate(pages)], "page_id bigint, html string, words string")
    assert [r.text for r in page_text.extract_text(df).orderBy("page_id").collect()] == [text for _, text in pages]
    assert page_text.extract_text(df.limit(0)).count() == 0


def test_page_text_without_an_article_element(spark):
    # Invented pages that name none of their parts: menus and link lists of many words go, short blocks inside the text stay.
    story = ["On ships", "Ships were made of wood for thousands of years, until iron became cheap enough to build with in large yards.",
             "Few are left.", "Those that remain lie in museums, where people may walk on their decks and look into the dark rooms below."]
    menu = "<ul><li><a href=1>Harbours of the whole wide world</a><li><a href=2>Sailors and their songs</a><li><a href=3>Maps</a></ul>"
    more = "<div><a href=4>How to tie the seven best knots</a></div><div><a href=5>Lighthouses of the western coast</a></div><div>Imprint</div>"
    pages = [f"<body>{menu}<h1>{story[0]}</h1>" + "".join(f"<{tag}>{t}</{tag}>" for t in story[1:]) + f"{more}</body>" for tag in ("p", "div")]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, html string")
    assert [r.text for r in page_text.extract_text(df).collect()] == ["\n\n".join(story)] * 2


def test_page_text_keeps_inline_elements_in_their_paragraph(spark):
    html = "<article><p>If <math><mi>x</mi></math> is <label>odd</label>, add one.</p><form><label>Name</label></form></article>"
    df = spark.createDataFrame([(1, html)], "page_id bigint, html string")
    assert page_text.extract_text(df).first().text == "If x is odd, add one."


def test_the_tree_looks_at_links_and_neighbours(spark):
    def asked(tree):
        return set() if isinstance(tree, bool) else {page_text.FEATURES[tree[0]]} | asked(tree[2]) | asked(tree[3])

    found = asked(page_text.train_tree(spark))
    assert "link_density" in found and any(name.endswith(("_before", "_after")) for name in found)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(int(k), [float(x) for x in rng.normal(0, 0.2, 8)]) for k in range(90)]
    vectors += [(200 + k, vectors[0][1]) for k in range(30)] + [(5, vectors[5][1])]  # many ties and a repeated row
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (None, vectors[1][1]), (920, [float("inf")] * 8)]
    df = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    ids = np.array([v[0] for v in vectors])
    values = np.floor(64 * np.array([v[1] for v in vectors], np.float32).astype(float)).astype(int)
    expected = set()
    for i in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        expected |= {(int(ids[i]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    got = vector_search.nearest(df, F.col("vec_id") % 20 == 0, block_rows=16).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert vector_search.nearest(df.limit(0), F.lit(True)).count() == 0


def test_packed_pieces_rebuild_every_text(docs, rows, none):
    from tokenizers import Tokenizer

    file = _tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    pieces = packing.pack(docs, file, length=256).collect()
    expected = Counter(zlib.crc32(np.array([*library.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in rows)
    in_order = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    texts, waiting = Counter(), b""
    for k, p in enumerate(in_order):
        before = in_order[k - 1] if k else None
        assert p.offset == (before.offset + before.length if before and before.sequence_id == p.sequence_id else 0)
        waiting += p.ids
        if p.start + p.length == p.doc_tokens:
            texts[zlib.crc32(waiting)] += 1
            waiting = b""
    fill = Counter()
    for p in pieces:
        fill[p.sequence_id] += p.length
    assert texts == expected and all(n == 256 for s, n in fill.items() if s != max(fill))
    assert packing.pack(none, file).count() == 0


def test_no_similar_lines_stay(spark, none):
    rng = random.Random(4)
    line = _words(rng, 40)
    texts = [" ".join(line), "own words of the first text here\n" + " ".join(line), " ".join([*line[:-1], "edited"]), "a b\nc d", "a b", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    gone = {(r.doc_id, r.line, r.first_id, r.first_line) for r in line_dedup.repeated_lines(df).collect()}
    assert gone == {(1, 1, 0, 0), (2, 0, 0, 0), (4, 0, 3, 0)}
    left = [r.text for r in line_dedup.drop_repeated_lines(df).orderBy("doc_id").collect()]
    assert left == [texts[0], "own words of the first text here", "", "a b\nc d", "", None]
    assert line_dedup.repeated_lines(none).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    # Made up for this test: the second page holds text that looks like the start of another record.
    pages = [(1, "http://a/", "é" * 60_000), (2, "http://a/\r\nb", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc" * 2000), (3, None, None),
             (4, "u", "é" * 60_000), (4, "u", "é" * 60_000), (5, "u", "short"), (6, "u", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "a"))
    records = warc.read_archives(spark, str(tmp_path / "a"))
    got = Counter(tuple(r) for r in warc.page_digests(records).collect())
    bodies = [(p[0], (p[2] or "").encode()) for p in pages]
    assert got == Counter((i, len(b), hashlib.sha256(b).hexdigest(), "revisit" if i == 4 else "response", 1 if i == 4 else None) for i, b in bodies)
    assert warc.unchunked(warc.chunked(b"ab" * 9000)) == b"ab" * 9000
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nab\r\n")


def test_no_stored_pages_are_left_once_archives_are_written(spark, tmp_path):
    with noted_copies() as left:
        warc.write_archives(spark.createDataFrame([(1, "u", "x" * 200), (2, "u", "x" * 200)], "page_id bigint, url string, html string"), str(tmp_path / "a"))
    assert not left


def test_lines_that_only_share_a_phrase_are_not_read_again(spark, monkeypatch):
    # Invented lines: all start with one phrase, and only the last is an edited copy of another.
    rng, compared, sets_of = random.Random(5), [], line_dedup._sets_of
    phrase = _words(rng, 12)
    texts = [" ".join([*phrase, *_words(rng, 30)]) for _ in range(6)]
    texts.append(texts[0].rsplit(" ", 1)[0] + " edited")

    def counted(*args):
        found = sets_of(*args)
        compared.append(found.count())
        return found

    monkeypatch.setattr(line_dedup, "_sets_of", counted)
    gone = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [(r.doc_id, r.first_id) for r in gone] == [(6, 0)]
    assert sum(compared) == 2
