"""Driver analysis for a boolean outcome: which conditions, pairs of conditions and drill-down paths make
the outcome likelier, and how a segment differs from the population.

All searches reduce the rows to counts per (feature, value) or per segment in one aggregation with a
map-side partial step; only those counts are windowed, ranked or compared. The only values brought to
the driver are the chosen cut of each numeric feature (one row per feature) and the winning member of
each drill level (one row per level).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.numbers import rate
from strata.operators.measures import long_by_dimension, matches_all
from strata.session import materialize

RESULT_COLUMNS = ["feature", "condition", "rows", "rate", "rest_rate", "lift"]


def _share(part: Column, whole: Column) -> Column:
    """part / whole as a double; 0 when ``whole`` is 0."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def _lift(inside: Column, outside: Column) -> Column:
    return F.when(outside != 0, inside / outside)


def number_text(c: Column) -> Column:
    """A numeric value as text: whole numbers without a fraction, others as Spark prints doubles."""
    d = c.cast("double")
    return F.when(d == F.floor(d), d.cast("bigint").cast("string")).otherwise(d.cast("string"))


def _flag(target: Column) -> Column:
    return F.coalesce(target, F.lit(False)).cast("int")


def _scored(df: DataFrame, inside_rows: Column, inside_pos: Column, total_rows: Column, total_pos: Column,
            min_rows: int) -> DataFrame:
    """Add rows, rate, rest_rate and lift for a condition and keep it when both sides hold ``min_rows``."""
    rest_rows, rest_pos = total_rows - inside_rows, total_pos - inside_pos
    return (df.withColumns({"rows": inside_rows, "rate": _share(inside_pos, inside_rows),
                            "rest_rate": _share(rest_pos, rest_rows), "__rest_rows": rest_rows})
            .where((F.col("rows") >= min_rows) & (F.col("__rest_rows") >= min_rows))
            .withColumn("lift", _lift(F.col("rate"), F.col("rest_rate"))))


def categorical_conditions(df: DataFrame, target: Column, features: Sequence[str], min_rows: int) -> DataFrame:
    """Every qualifying 'feature = v' over the non-NULL values of each categorical feature."""
    if not features:
        return None
    long = long_by_dimension(df, features, [_flag(target).alias("__y")], "feature", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("__y").alias("__pos"))
    per_feature = Window.partitionBy("feature")
    scored = _scored(counts, F.col("__n"), F.col("__pos"), F.sum("__n").over(per_feature),
                     F.sum("__pos").over(per_feature), min_rows)
    return scored.select("feature", F.concat(F.lit("= "), F.col("value")).alias("condition"), *RESULT_COLUMNS[2:])


def numeric_cuts(df: DataFrame, target: Column, features: Sequence[str], min_rows: int) -> DataFrame:
    """The best qualifying cut 'feature <= t' or 'feature > t' of each numeric feature.

    Rows and positives are counted per distinct value; running sums over the sorted values of a feature
    then give both sides of every cut at once. Best is the highest lift, ties by the smaller t, then '<='.
    Columns: feature, direction, threshold (double), and the scores.
    """
    if not features:
        return None
    cols = [F.col(f).cast("double").alias(f"__num_{i}") for i, f in enumerate(features)]
    wide = df.select(_flag(target).alias("__y"), *cols)
    long = wide.unpivot(["__y"], [f"__num_{i}" for i in range(len(features))], "feature", "t")
    names = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f"__num_{i}"), F.lit(f))])
    counts = (long.where(F.col("t").isNotNull()).withColumn("feature", names[F.col("feature")])
              .groupBy("feature", "t").agg(F.count(F.lit(1)).alias("__n"), F.sum("__y").alias("__pos")))
    both = _running_counts(counts).withColumn("direction", F.explode(F.array(F.lit("<="), F.lit(">"))))
    le = F.col("direction") == "<="
    inside_n = F.when(le, F.col("__le_n")).otherwise(F.col("__all_n") - F.col("__le_n"))
    inside_pos = F.when(le, F.col("__le_pos")).otherwise(F.col("__all_pos") - F.col("__le_pos"))
    scored = _scored(both, inside_n, inside_pos, F.col("__all_n"), F.col("__all_pos"), min_rows)
    best = Window.partitionBy("feature").orderBy(F.col("lift").desc_nulls_last(), F.col("t").asc(),
                                                 F.col("direction").asc())
    return (scored.withColumn("__rn", F.row_number().over(best)).where(F.col("__rn") == 1)
            .select("feature", "direction", F.col("t").alias("threshold"), *RESULT_COLUMNS[2:]))


def _running_counts(counts: DataFrame) -> DataFrame:
    """Add rows and positives up to each value of a feature (``__le_n``, ``__le_pos``), and those of the whole feature.

    The values are sorted over many partitions and summed within each; the totals of a feature's earlier partitions, one row for
    each, are then added. So a feature with a different value on every row is not one task.
    """
    part = F.spark_partition_id()
    frozen = materialize(counts.repartitionByRange("feature", "t").withColumn("__part", part))
    local = Window.partitionBy("feature", "__part").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = frozen.groupBy("feature", "__part").agg(F.sum("__n").alias("__part_n"), F.sum("__pos").alias("__part_pos"))
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("feature", "__part", *[F.coalesce(F.sum(f"__part_{c}").over(earlier), F.lit(0)).alias(f"__before_{c}") for c in ("n", "pos")],
                            *[F.sum(f"__part_{c}").over(whole).alias(f"__all_{c}") for c in ("n", "pos")])
    return frozen.join(offsets, ["feature", "__part"]).withColumns(
        {f"__le_{c}": F.col(f"__before_{c}") + F.sum(f"__{c}").over(local) for c in ("n", "pos")})


def key_influencers(df: DataFrame, target: Column, categorical: Sequence[str], numeric: Sequence[str],
                    min_rows: int = 30) -> DataFrame:
    """Single conditions ranked by lift: the outcome rate inside a condition over the rate outside it.

    Conditions are 'feature = v' for every non-NULL value of a categorical feature, and the best cut of
    each numeric feature. Inside and outside are taken among the rows where the feature is not NULL, and
    both must hold ``min_rows``. Lift is NULL when the outside rate is 0.
    Columns: feature, condition ('= v', '<= t' or '> t'), rows, rate, rest_rate, lift.
    """
    parts = []
    cats = categorical_conditions(df, target, categorical, min_rows)
    if cats is not None:
        parts.append(cats)
    cuts = numeric_cuts(df, target, numeric, min_rows)
    if cuts is not None:
        parts.append(cuts.select("feature", F.concat_ws(" ", "direction", number_text(F.col("threshold")))
                                 .alias("condition"), *RESULT_COLUMNS[2:]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("lift").desc_nulls_last(), "feature", "condition")


@dataclass(frozen=True)
class Cut:
    """A chosen numeric condition: ``feature direction threshold``."""

    feature: str
    direction: str
    threshold: float

    def holds(self) -> Column:
        c = F.col(self.feature).cast("double")
        return c <= F.lit(self.threshold) if self.direction == "<=" else c > F.lit(self.threshold)

    def label(self) -> str:
        t = self.threshold
        text = str(int(t)) if float(t).is_integer() else repr(t)
        return f"{self.feature} {self.direction} {text}"


def chosen_cuts(df: DataFrame, target: Column, numeric: Sequence[str], min_rows: int) -> list[Cut]:
    """The best cut of each numeric feature, brought to the driver (at most one row per feature)."""
    cuts = numeric_cuts(df, target, numeric, min_rows)
    if cuts is None:
        return []
    return [Cut(r["feature"], r["direction"], r["threshold"])
            for r in cuts.select("feature", "direction", "threshold").collect()]


def top_segments(df: DataFrame, target: Column, categorical: Sequence[str], numeric: Sequence[str],
                 min_rows: int = 30, n: int = 10) -> DataFrame:
    """The ``n`` pairs of conditions on different features whose joint group has the highest outcome rate.

    Conditions are every 'feature = v' of the categorical features and the chosen cut of each numeric
    feature (see ``key_influencers``). Rows are first counted by the conditions that they meet, so that only
    distinct combinations are expanded. Each emits the label of every pair it meets, labels written in
    feature-name order, and one aggregation adds up rows and positives per label; the overall counts come
    from the same pass. Groups under ``min_rows`` are dropped; ties go to more rows, then the label.
    Columns: segment, rows, share (of all rows), rate, gap (rate minus the overall rate).
    """
    labels: dict[str, Column] = {}
    for f in categorical:
        labels[f] = F.when(F.col(f).isNotNull(), F.concat(F.lit(f"{f} = "), F.col(f).cast("string")))
    for cut in chosen_cuts(df, target, numeric, min_rows):
        labels[cut.feature] = F.when(cut.holds(), F.lit(cut.label()))
    met = {f: f"__met_{k}" for k, f in enumerate(labels)}
    grouped = df.select(_flag(target).alias("__y"), *[labels[f].alias(c) for f, c in met.items()]).groupBy(*met.values()).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("__y").alias("__y"))
    pairs = [F.concat(met[a], F.lit(" and "), met[b]) for a, b in combinations(sorted(labels), 2)]
    everyone = F.lit(None).cast("string")
    segments = F.filter(F.array(*pairs), lambda x: x.isNotNull()) if pairs else F.array().cast("array<string>")
    exploded = grouped.select("__n", "__y", F.explode(F.concat(F.array(everyone), segments)).alias("segment"))
    counts = exploded.groupBy("segment").agg(F.sum("__n").alias("rows"), F.sum("__y").alias("__pos"))
    whole = Window.partitionBy()
    all_rows = F.max(F.when(F.col("segment").isNull(), F.col("rows"))).over(whole)
    all_pos = F.max(F.when(F.col("segment").isNull(), F.col("__pos"))).over(whole)
    scored = (counts.withColumns({"__all_rows": all_rows, "__all_pos": all_pos})
              .where(F.col("segment").isNotNull() & (F.col("rows") >= min_rows))
              .withColumns({"share": _share(F.col("rows"), F.col("__all_rows")),
                            "rate": _share(F.col("__pos"), F.col("rows"))})
              .withColumn("gap", F.col("rate") - _share(F.col("__all_pos"), F.col("__all_rows"))))
    return (scored.orderBy(F.col("rate").desc(), F.col("rows").desc(), F.col("segment").asc())
            .limit(n).select("segment", "rows", "share", "rate", "gap"))


def decompose(df: DataFrame, target: Column, dims: Sequence[str], depth: int = 3, min_rows: int = 30,
              fixed_order: bool = False) -> DataFrame:
    """Drill the outcome rate down ``dims``, following the highest-rate member at each level.

    Level 1 splits all rows by every dimension; each later level splits the group chosen so far by every
    dimension not used yet. With ``fixed_order`` the levels instead split by the dimensions in the order
    given, one per level, still following the highest-rate member. Per level, one aggregation gives rows and the rate (``measure``) for every
    (dimension, value); ``small`` marks groups under ``min_rows``. The chosen row is the highest measure
    among groups that are not small, ties by dimension then value ascending (NULL first); when none
    qualifies the drill stops. Values are text and NULL is a member. Each level is one job over the
    input, which is checkpointed first, and its small result is checkpointed too.
    Columns: level, dimension, value, rows, measure, chosen, small.
    """
    base = materialize(df.select(*[F.col(d).cast("string").alias(d) for d in dims], _flag(target).alias("__y")))
    path: dict[str, str | None] = {}
    levels = []
    for level in range(1, depth + 1):
        remaining = [d for d in dims if d not in path]
        if fixed_order:
            remaining = remaining[:1]
        if not remaining:
            break
        cond = F.lit(True)
        for d, v in path.items():
            cond = cond & F.col(d).eqNullSafe(F.lit(v).cast("string"))
        long = long_by_dimension(base.where(cond), remaining, ["__y"])
        counts = materialize(long.groupBy("dimension", "value").agg(
            F.count(F.lit(1)).alias("rows"), rate(F.col("__y") == 1).alias("measure"))
            .withColumns({"level": F.lit(level), "small": F.col("rows") < min_rows}))
        winner = (counts.where(~F.col("small"))
                  .orderBy(F.col("measure").desc(), F.col("dimension").asc(), F.col("value").asc_nulls_first())
                  .select("dimension", "value").limit(1).collect())
        if winner:
            wd, wv = winner[0]["dimension"], winner[0]["value"]
            chosen = (F.col("dimension") == wd) & F.col("value").eqNullSafe(F.lit(wv).cast("string"))
        else:
            chosen = F.lit(False)
        levels.append(counts.withColumn("chosen", chosen))
        if not winner:
            break
        path[wd] = wv
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out.select(F.col("level").cast("int"), "dimension", "value", F.col("rows").cast("bigint"),
                      "measure", "chosen", "small")


def segment_profile(df: DataFrame, segment: Mapping[str, object], features: Sequence[str]) -> DataFrame:
    """Share of each (feature, value) inside the segment (rows meeting every pair of ``segment``) and in the
    whole population. Values are text and NULL is a value; ``share_in`` is 0 when the segment is empty.
    Columns: feature, value, share_in, share_all.
    """
    long = long_by_dimension(df, features, [matches_all(segment).cast("int").alias("__in")], "feature", "value")
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("__n"), F.sum("__in").alias("__n_in"))
    per_feature = Window.partitionBy("feature")
    return counts.select("feature", "value",
                         _share(F.col("__n_in"), F.sum("__n_in").over(per_feature)).alias("share_in"),
                         _share(F.col("__n"), F.sum("__n").over(per_feature)).alias("share_all"))
