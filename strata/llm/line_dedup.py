"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly, as an exact set-similarity join.

A line's tokens are its runs of ``width`` words, or all its words as one token if it has fewer. Two lines are alike when the
Jaccard similarity of their token sets reaches the threshold. Tokens are ordered by rarity, so that lines over the threshold share
one of their first tokens. Sizes, token positions and parities rule out nearly all other pairs, and whole sets are made and compared
only for the rest. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize, remove_copy

# Token frequencies are summed by hash in this many counters at any scale: they only order tokens.
COUNTERS = 1 << 16
WORD_GAP = r"[ \\x09-\\x0D]+"
# Documents are looked up in this many bits before their lines are read again; a few others pass, which a join then drops.
MARKS = 1 << 24


def _words(column: str) -> str:
    return f"array_remove(split({column}, '{WORD_GAP}', -1), '')"


def _runs(words: str, width: int) -> str:
    """``width`` arrays that hold the first, second and further words of every run."""
    return ", ".join(f"slice({words}, {k}, greatest(0, size({words}) - {width - 1}))" for k in range(1, width + 1))


def _tokens(column: str, width: int) -> Column:
    """The distinct hashed runs of ``width`` words of a text column; fewer words are one run.

    The words are bound by a lambda, so they are split once however the optimiser arranges the plan.
    """
    return F.expr(f"""get(transform(array({_words(column)}),
                      words -> if(size(words) between 1 and {width - 1}, array(xxhash64(words)),
                                  array_distinct(transform(arrays_zip({_runs("words", width)}), x -> xxhash64(x))))), 0)""")


def _by_rarity(texts: DataFrame, width: int) -> Column:
    """The tokens of a line, rare ones first: how common they are in whole texts stands in their top bits."""
    # Rows of words instead of arrays of tokens: Spark hashes them in generated code.
    run = [f"word_{k}" for k in range(width)]
    runs = texts.select(F.expr(_words("text")).alias("words")).select(F.expr(f"inline(arrays_zip({_runs('words', width)}))").alias(*run))
    counts = materialize(runs.groupBy(F.pmod(F.xxhash64(*run), F.lit(COUNTERS)).alias("counter")).count())
    usual = (counts.agg(F.sum("count")).first()[0] or 0) / COUNTERS
    usual += 8 * usual ** 0.5 + 8
    common = {r["counter"]: r["count"] for r in counts.where(F.col("count") > usual).collect()}

    def rarity(token: Column) -> Column:
        levels = [[c for c, n in common.items() if n > usual * step] for step in (1, 4, 16, 64)]
        return sum((F.pmod(token, F.lit(COUNTERS)).isin(level).cast("bigint") for level in levels if level), F.lit(0).cast("bigint"))

    return F.sort_array(F.transform("tokens", lambda x: F.shiftleft(rarity(x), 58).bitwiseOR(x.bitwiseAND(F.lit((1 << 58) - 1)))))


def repeated_lines(docs: DataFrame, threshold: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, key, line, first_id, first_line) for every line to remove; lines are counted from 0.

    Lines are taken in order of document id (NULL last) and position. A line goes if its tokens equal those of an earlier line, or
    if it is similar to an earlier line that had not been removed when they were compared; afterwards no two lines that stay are
    similar. ``first_id`` and ``first_line`` name the earlier line. Lines under ``width`` words go only if an
    earlier line has the same words. NULL and empty texts have no lines to remove. Rows that repeat an id and text are treated
    alike, so their lines stay or go together. An empty table gives no rows.

    Equal lines are merged before tokens are compared, and with partial sums before the shuffle. Similar lines are first compared
    with the earliest line for each shared token only, so a large family of edited copies shrinks without forming its pairs.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc"), F.xxhash64(F.col(f"`{id_col}`"), text).alias("key"), text.alias("text"))
    lines = texts.select("doc", "key", F.posexplode_outer(F.split("text", "\n", -1)).alias("line", "content"))
    by_rarity = _by_rarity(texts.select("text"), width)
    ranked = lines.select("doc", "key", "line", _tokens("content", width).alias("tokens")).select("doc", "key", "line", by_rarity.alias("tokens"))
    n = F.size("tokens")
    ahead = (n - F.ceil(n * threshold / 100) + 1).cast("int")
    place = F.struct(F.col("doc").isNull().alias("unknown"), "doc", "key", "line")
    kept = materialize(ranked.select(place.alias("place"), F.xxhash64("tokens").alias("set"), n.alias("n"), F.slice("tokens", 1, ahead).alias("first"),
                                     _parity("tokens").alias("parity"))).where("n > 0")
    sets = materialize(kept.groupBy("set").agg(F.min("place").alias("place"), *[F.first(c).alias(c) for c in ("n", "first", "parity")]))

    places = materialize(kept.select("set", "place"))
    remove_copy(kept)  # its tokens are in ``sets`` now

    by_token = Window.partitionBy("token")
    shared = (sets.select("set", F.posexplode("first").alias("at", "token"))
              .withColumns({"low": F.min("set").over(by_token), "high": F.max("set").over(by_token)})
              .where("low <> high").select("token", "set", "at"))
    shared = materialize(shared.join(sets.select("set", "place", "n", "parity"), "set"))
    earliest = materialize(sets.select("set", F.col("place").alias("first_place")))
    remove_copy(sets)

    removed, stored = None, shared
    for everyone in (False, False, True):
        found = _matches(shared, texts, width, threshold, everyone)
        removed = found if removed is None else removed.unionByName(found)
        shared = shared.join(found.select("set"), "set", "left_anti")
    remove_copy(stored)
    near = removed.groupBy("set").agg(F.min("by").alias("by"))
    # Stored before the join, so that Spark can split the copies of a very common line.
    first = materialize(earliest.join(near, "set", "left"))
    remove_copy(earliest)
    gone = (places.join(first, "set").where("by is not null or place <> first_place")
            .withColumn("first", F.when(F.col("place") == F.col("first_place"), F.col("by")).otherwise(F.col("first_place"))))
    return gone.select(F.col("place.doc").alias(id_col), "place.key", "place.line", F.col("first.doc").alias("first_id"), F.col("first.line").alias("first_line"))


def _parity(tokens: str) -> Column:
    """Whether each of 64 buckets holds an odd number of tokens: sets differ in at least as many tokens as in odd buckets."""
    return F.expr(f"aggregate({tokens}, 0L, (odd, x) -> odd ^ shiftleft(1L, cast(x & 63 as int)))")


def _sets_of(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """(set, tokens) of the lines in ``pairs``: read again from their documents, so tokens of all others are never stored."""
    wanted = materialize(pairs.select("set", "place").union(pairs.select("other", "by"))
                         .select("set", F.col("place.key").alias("of"), F.col("place.line").alias("at")).distinct())
    slot = F.pmod("of", F.lit(MARKS))
    marks = wanted.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(of, {MARKS}) & 63 as int)))").alias("bits"))
    slot = F.pmod("key", F.lit(MARKS))
    marked = (texts.join(F.broadcast(marks), F.shiftright(slot, 6) == F.col("word"))
              .where(F.expr(f"(shiftright(bits, cast(pmod(key, {MARKS}) & 63 as int)) & 1) = 1")))
    lines = marked.select("key", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    found = lines.join(wanted, (F.col("key") == F.col("of")) & (F.col("line") == F.col("at")))
    tokens = materialize(found.groupBy("set").agg(F.first("content").alias("content")).select("set", _tokens("content", width).alias("tokens")))
    remove_copy(wanted)
    return tokens


def _matches(shared: DataFrame, texts: DataFrame, width: int, threshold: int, everyone: bool) -> DataFrame:
    """(set, by): lines similar to an earlier one, which is the earliest for a shared token or, with ``everyone``, any."""
    earlier = shared if everyone else shared.groupBy("token").agg(F.min(F.struct("place", "set", "n", "at", "parity")).alias("e")).select("token", "e.*")
    earlier = earlier.select("token", F.col("set").alias("other"), F.col("place").alias("by"), F.col("n").alias("m"), F.col("at").alias("other_at"),
                             F.col("parity").alias("other_parity"))
    most = F.least("at", "other_at") + F.least(F.col("n") - F.col("at"), F.col("m") - F.col("other_at"))
    apart = F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity")))
    both = F.col("n") + F.col("m")
    pairs = materialize(shared.join(earlier, "token").where("by < place")
                        .where((100 * F.least("n", "m") >= threshold * F.greatest("n", "m")) & ((100 + threshold) * most >= threshold * both)
                               & ((100 + threshold) * apart <= (100 - threshold) * both))
                        .select("set", "place", "other", "by").distinct())
    tokens = _sets_of(pairs, texts, width)
    both = (pairs.join(tokens, "set").join(tokens.select(F.col("set").alias("other"), F.col("tokens").alias("other_tokens")), "other")
            .withColumn("common", F.size(F.array_intersect("tokens", "other_tokens"))))
    found = materialize(both.where(100 * F.col("common") >= threshold * (F.size("tokens") + F.size("other_tokens") - F.col("common")))
                        .groupBy("set").agg(F.min("by").alias("by")))
    remove_copy(pairs)
    remove_copy(tokens)
    return found


def drop_repeated_lines(docs: DataFrame, threshold: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` names; every row stays, if need be with an empty text."""
    gone = repeated_lines(docs, threshold, width, id_col, text_col).groupBy("key").agg(F.collect_set("line").alias("__gone"))
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    left = F.array_join(F.filter(F.split(text, "\n", -1), lambda x, i: ~F.array_contains("__gone", i)), "\n")
    return (docs.withColumn("__key", F.xxhash64(F.col(f"`{id_col}`"), text)).join(gone.withColumnRenamed("key", "__gone_key"), F.col("__key") == F.col("__gone_key"), "left")
            .select(*[F.when(F.col("__gone").isNull(), F.col(f"`{c}`")).otherwise(left).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]))
