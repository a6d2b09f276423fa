"""Text quality by weak supervision: rules vote or abstain, and their votes are weighed by estimated accuracies.

Expectation-maximisation over the vote patterns of the whole corpus finds how often each rule votes each way on good and on
bad texts, without labels; a text is kept if it is more likely good than bad. A bad vote of a rule that often blames good
texts is outweighed by the good votes of others. All steps are Spark expressions. The iterations run on one row for each
pattern of votes, of which there are at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

# Name, condition for a vote that the text is bad, condition for a vote that it is good; neither: the rule abstains.
RULES = [
    ("symbols", "10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    ("marks", "10 * n_marks > word_chars", "20 * n_marks <= word_chars"),
    ("repetition", "10 * n_repeat_words > 3 * n_words", "10 * n_repeat_words <= n_words"),
    ("repeated_lines", "5 * n_dup_lines > n_lines", "n_dup_lines = 0"),
    ("shouting", "5 * n_capitals > word_chars", "20 * n_capitals <= word_chars"),
    ("exclamation", "10 * n_exclamations > n_words", "50 * n_exclamations <= n_words"),
    ("word_length", "word_chars > 7 * n_words or word_chars < 3 * n_words", "word_chars between 4 * n_words and 6 * n_words"),
    ("line_length", "n_words < 12 * n_lines", "n_words <= 200 * n_lines"),
]
WORD_GAP = r"[ \\x09-\\x0D]+"


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of words, characters, symbols, lines and repetitions of ``text_col`` added.

    Words are runs of characters other than space and the control characters 9 to 13; NULL counts as no text.
    ``n_repeat_words`` counts the words that lie in a run of three words found at least twice in the text. Runs are found
    by sorting their hashes, with each run's position in the low bits, so the work grows with n log n for long texts.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    lines = "filter(split(__text, '\\n', -1), x -> x rlike '[^ \\\\x09-\\\\x0D]')"
    return (docs.withColumn("__text", text)
            .withColumn("__words", F.expr(f"array_remove(split(__text, '{WORD_GAP}', -1), '')"))
            .withColumn("__lines", F.expr(lines))
            .withColumns({"n_words": F.size("__words").cast("bigint"),
                          "word_chars": F.char_length(F.array_join("__words", "")).cast("bigint"),
                          "n_symbols": F.expr("regexp_count(__text, '[#*$%&|<>]')").cast("bigint"),
                          "n_marks": F.expr("regexp_count(__text, '[^\\\\p{L}\\\\p{M}\\\\p{N}\\\\s]')").cast("bigint"),
                          "n_capitals": F.expr("regexp_count(__text, '\\\\p{Lu}')").cast("bigint"),
                          "n_exclamations": F.expr("regexp_count(__text, '!')").cast("bigint"),
                          "n_lines": F.size("__lines").cast("bigint"),
                          "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
                          "__low": F.expr("shiftleft(1L, length(bin(size(__words)))) - 1")})
            .withColumn("__runs", F.expr("""sort_array(transform(slice(__words, 1, greatest(0, size(__words) - 2)),
                (x, i) -> (xxhash64(x, __words[i + 1], __words[i + 2]) & ~__low) | i))"""))
            .withColumn("__again", F.expr("""sort_array(transform(filter(__runs, (x, i) ->
                (i > 0 and (x & ~__low) = (__runs[i - 1] & ~__low)) or (i + 1 < size(__runs) and (x & ~__low) = (__runs[i + 1] & ~__low))),
                x -> x & __low))"""))
            .withColumn("n_repeat_words", F.expr("""aggregate(transform(__again, (x, i) ->
                if(i + 1 < size(__again), least(3L, __again[i + 1] - x), 3L)), 0L, (a, b) -> a + b)"""))
            .drop("__text", "__words", "__lines", "__low", "__runs", "__again"))


def _votes() -> list[Column]:
    """One column for each rule: 0 bad, 1 abstains, 2 good."""
    return [F.expr(f"case when {bad} then 0 when {good} then 2 else 1 end").alias(name) for name, bad, good in RULES]


def _log_odds(prior: float, weights: dict[str, list[float]]) -> Column:
    """Log odds that a text with the row's votes is good."""
    odds = F.lit(prior)
    for name, by_vote in weights.items():
        odds = odds + F.when(F.col(name) == 0, by_vote[0]).when(F.col(name) == 2, by_vote[2]).otherwise(by_vote[1])
    return odds


def fit_votes(patterns: DataFrame, iterations: int = 15) -> tuple[float, dict[str, list[float]]]:
    """Log odds of a good text and, for each rule and vote, the log of how much likelier good texts get that vote.

    ``patterns`` has the votes and a count ``n``. At first, texts with a bad vote count as probably bad and all others as
    probably good; each step then estimates the rules' behaviour from these probabilities, and the probabilities from the
    rules. Counts start at one, so no vote is impossible.
    """
    names = [name for name, _, _ in RULES]

    def sums(amount: Column) -> dict[str, float]:
        row = patterns.agg(F.sum(amount).alias("all"), *[
            F.sum(F.when(F.col(c) == v, amount)).alias(f"{c}_{v}") for c in names for v in (0, 2)]).first().asDict()
        return {k: float(v or 0) for k, v in row.items()}

    total = sums(F.col("n"))
    good = F.when(F.least(*names) == 0, 0.1).otherwise(0.9)
    prior, weights = 0.0, {}
    for _ in range(iterations):
        mass = sums(good * F.col("n"))
        before, prior = prior, math.log((mass["all"] + 1) / (total["all"] - mass["all"] + 1))
        for c in names:
            odds = []
            for count in (lambda side: side[f"{c}_0"], lambda side: side["all"] - side[f"{c}_0"] - side[f"{c}_2"],
                          lambda side: side[f"{c}_2"]):
                odds.append(math.log((max(0.0, count(mass)) + 1) / (mass["all"] + 3))
                            - math.log((max(0.0, count(total) - count(mass)) + 1) / (total["all"] - mass["all"] + 3)))
            weights[c] = odds
        good = 1 / (1 + F.exp(-_log_odds(prior, weights)))
        if abs(prior - before) < 1e-3:
            break
    return prior, weights


def judge_quality(docs: DataFrame, text_col: str = "text", least_probability: float = 0.5) -> DataFrame:
    """``docs`` with the measures of ``text_measures``, ``base_failed``, ``quality`` and ``kept`` added.

    ``base_failed`` marks texts under 50 words or with over half of their words in repeated runs. ``quality`` is the estimated
    probability of a good text, and ``kept`` holds where it reaches ``least_probability`` and the base check passed. The rules'
    accuracies are estimated on the texts that pass the base check, since only these are left to the rules. Every row gets a
    verdict: NULL and empty texts fail the base check. Columns of the same names are replaced; an empty table gives no rows.
    """
    names = [name for name, _, _ in RULES]
    added = ["n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words"]
    clash = {*added, *names, "base_failed", "quality", "kept"} - {text_col}
    given = [c for c in docs.columns if c not in clash]
    measured = materialize(text_measures(docs.select(*[F.col(f"`{c}`") for c in given]), text_col)
                           .select(*[F.col(f"`{c}`") for c in given if c != text_col], *added))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    patterns = materialize(measured.where(~failed).select(*_votes()).groupBy(*names).agg(F.count(F.lit(1)).alias("n")))
    prior, weights = fit_votes(patterns)
    voted = measured.select("*", *_votes())
    return (voted.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-_log_odds(prior, weights))))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_probability)).drop(*names))
