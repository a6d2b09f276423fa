"""Employee attrition analysis: preparing the raw employee extract and the measures and driver searches
over it.

Preparation removes exact copies, keeps one row per employee id (lowest monthly income, then lowest daily
rate, then the remaining columns in table order, NULLs last throughout), drops columns that hold a single
value, adds a sort key for the salary bracket, and extracts the department and job-role dimensions with
dense keys. Every analysis runs on the prepared rows; a leaver is an employee whose attrition is exactly
'Yes'.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import rate
from strata.operators import drivers, influence, measures
from strata.operators.cleanse import drop_constant_columns, with_ordinal
from strata.operators.dedup import distinct_rows, first_per_key
from strata.operators.keys import extract_dimension
from strata.session import materialize
from strata.sources.schemas import HR_EMPLOYEES

# Salary brackets of the extract in ascending order; the key is the 1-based position.
SALARY_SLABS = ["Upto 5k", "5k-10k", "10k-15k", "15k+"]



def leaver():
    """The outcome: attrition is exactly 'Yes'."""
    return F.col("attrition") == "Yes"


def on_overtime():
    return F.col("over_time") == "Yes"


# Attributes searched for influencers and segments.
INFLUENCER_CATEGORICAL = ["department", "job_role", "marital_status", "over_time", "business_travel",
                          "education_field", "gender", "age_group"]
INFLUENCER_NUMERIC = ["job_level", "total_working_years", "years_at_company", "years_since_last_promotion",
                      "num_companies_worked", "age"]
# Dimensions of the selector breakdown, the drill-down and the segment profile.
SELECTOR_DIMENSIONS = ["department", "job_role", "job_level"]
DECOMPOSITION_DIMENSIONS = ["department", "job_role", "over_time", "job_level", "marital_status"]
PROFILE_FEATURES = ["department", "job_role", "marital_status", "age_group", "business_travel", "education_field"]
DEFAULT_SEGMENT = {"over_time": "Yes", "job_level": 1}
# Sales representatives who work overtime.
SALES_OVERTIME_SEGMENT = {"department": "Sales", "job_role": "Sales Representative", "over_time": "Yes"}
DEFAULT_MIN_ROWS = 30
# A stricter qualification: a condition must hold, and fail, for at least this many employees.
STRICT_MIN_ROWS = 100
# Means shown along the job level, in display order.
LEVEL_MEANS = {"avg_work_life_balance": "work_life_balance",
               "avg_years_since_last_promotion": "years_since_last_promotion",
               "avg_total_working_years": "total_working_years",
               "avg_num_companies_worked": "num_companies_worked"}


@dataclass
class PreparedEmployees:
    """The cleaned employee rows, their two dimensions, and what preparation removed."""

    employees: DataFrame
    departments: DataFrame
    job_roles: DataFrame
    complete: DataFrame  # the employee rows with constant columns kept, for analyses that need them
    dropped_columns: list[str] = field(default_factory=list)
    raw: DataFrame | None = None
    unique_rows: DataFrame | None = None

    def removal_report(self) -> DataFrame:
        """Rows removed as exact copies and as repeated keys: step, rows_removed (three counting jobs)."""
        raw_rows, unique_rows, kept_rows = self.raw.count(), self.unique_rows.count(), self.employees.count()
        spark = self.employees.sparkSession
        return spark.createDataFrame(
            [("exact_duplicates", raw_rows - unique_rows), ("key_duplicates", unique_rows - kept_rows)],
            "step string, rows_removed bigint")


def keep_order(columns: list[str]):
    """Preference among rows of one employee id: lowest income, lowest daily rate, then table order."""
    return ([F.col("monthly_income").asc_nulls_last(), F.col("daily_rate").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in columns])


def prepare_employees(raw: DataFrame) -> PreparedEmployees:
    """Clean the raw employee extract (see the module docstring).

    Exact copies go first, in a shuffle on all columns with map-side dedup; the per-id choice then uses a
    rank filter, so even an id repeated on a third of the rows is reduced to one row per map task before
    it moves. The kept rows are checkpointed once: the constant-column scan, both dimensions and the
    keyed result all read that copy.
    """
    unique = distinct_rows(raw)
    kept = materialize(first_per_key(unique, ["emp_id"], keep_order(raw.columns)))
    _, dropped = drop_constant_columns(kept)
    slabbed = with_ordinal(kept, "salary_slab", SALARY_SLABS, "salary_slab_key")
    departments, keyed = extract_dimension(slabbed, "department", "department_key")
    job_roles, keyed = extract_dimension(keyed, "job_role", "job_role_key")
    complete = keyed.select(*raw.columns, "salary_slab_key", "department_key", "job_role_key")
    return PreparedEmployees(complete.drop(*dropped), departments, job_roles, complete, dropped, raw, unique)


# -- measures ----------------------------------------------------------------------------------------

def conditional_rate(employees: DataFrame) -> DataFrame:
    """Employees, leavers, attrition rate and overtime rate of the whole population."""
    return employees.agg(*measures.outcome_counts(leaver()), rate(on_overtime()).alias("overtime_rate"))


def hr_kpis(employees: DataFrame, where: Mapping[str, object] | None = None) -> DataFrame:
    """Headcount, attrition rate, mean monthly income and mean job satisfaction under ``where``."""
    return measures.headline_measures(employees, leaver(), {"avg_monthly_income": "monthly_income",
                                                          "avg_job_satisfaction": "job_satisfaction"}, where)


def rate_by_age_group(employees: DataFrame) -> DataFrame:
    return measures.rate_by(employees, leaver(), ["age_group"])


def measures_by_selector(employees: DataFrame, selected: str | None = None) -> DataFrame:
    """Employees, attrition rate and mean income per value of the selected dimension (all three if none)."""
    return measures.measures_by_dimension(employees, leaver(), SELECTOR_DIMENSIONS, "monthly_income",
                                          "avg_monthly_income", selected)


def level_anomalies(employees: DataFrame) -> DataFrame:
    """Attrition along job level, with peaks flagged and work-pattern averages per level."""
    return measures.level_profile(employees, "job_level", leaver(), {"overtime_rate": on_overtime()}, LEVEL_MEANS)


# -- driver searches ---------------------------------------------------------------------------------

def key_influencers(employees: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    return drivers.key_influencers(employees, leaver(), INFLUENCER_CATEGORICAL, INFLUENCER_NUMERIC, min_rows)


def top_segments(employees: DataFrame, min_rows: int = DEFAULT_MIN_ROWS, n: int = 10) -> DataFrame:
    return drivers.top_segments(employees, leaver(), INFLUENCER_CATEGORICAL, INFLUENCER_NUMERIC, min_rows, n)


def decomposition_tree(employees: DataFrame, dims=None, depth: int = 3, min_rows: int = DEFAULT_MIN_ROWS,
                       fixed_order: bool = False) -> DataFrame:
    """The attrition drill-down: greedy over ``dims`` by default, or down ``dims`` in the given order."""
    return drivers.decompose(employees, leaver(), dims or DECOMPOSITION_DIMENSIONS, depth, min_rows, fixed_order)


def segment_profile(employees: DataFrame, segment: Mapping[str, object] | None = None) -> DataFrame:
    return drivers.segment_profile(employees, DEFAULT_SEGMENT if segment is None else segment, PROFILE_FEATURES)


def attrition_influence_model(employees: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Coefficients of a logistic model of leaving over the influencer attributes (see ``influence``)."""
    model = influence.fit_influence_model(employees, leaver(), INFLUENCER_CATEGORICAL, INFLUENCER_NUMERIC,
                                          reg_param=reg_param)
    return model.terms()


# -- reference SQL (DuckDB) over a view named hr_employees ------------------------------------------------

_RAW_COLUMNS = [f.name for f in HR_EMPLOYEES.fields]
_KEEP_ORDER = ", ".join(["monthly_income ASC NULLS LAST", "daily_rate ASC NULLS LAST"]
                        + [f"{c} ASC NULLS LAST" for c in _RAW_COLUMNS])

EMPLOYEES_CTE = f"""WITH hr_unique AS (SELECT DISTINCT * FROM hr_employees),
hr_ranked AS (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY {_KEEP_ORDER}) AS rn FROM hr_unique),
employees AS (SELECT * EXCLUDE (rn) FROM hr_ranked WHERE rn = 1)"""


def _rate_sql(cond: str) -> str:
    return f"coalesce((count(*) FILTER (WHERE {cond}))::DOUBLE / nullif(count(*), 0), 0.0)"


def _long_sql(features: list[str], extra: str, name: str = "feature", value: str = "value") -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{f}' AS {name}, CAST({f} AS VARCHAR) AS {value}, {extra} FROM employees" for f in features)


HR_PREPARE_SQL = f"""{EMPLOYEES_CTE},
departments AS (SELECT department, dense_rank() OVER (ORDER BY department) AS department_key
                FROM (SELECT DISTINCT department FROM employees WHERE department IS NOT NULL)),
job_roles AS (SELECT job_role, dense_rank() OVER (ORDER BY job_role) AS job_role_key
              FROM (SELECT DISTINCT job_role FROM employees WHERE job_role IS NOT NULL))
SELECT e.* EXCLUDE (employee_count, standard_hours, over18),
       CAST(CASE e.salary_slab WHEN 'Upto 5k' THEN 1 WHEN '5k-10k' THEN 2 WHEN '10k-15k' THEN 3
                               WHEN '15k+' THEN 4 END AS INTEGER) AS salary_slab_key,
       d.department_key, j.job_role_key
FROM employees e LEFT JOIN departments d ON e.department = d.department
LEFT JOIN job_roles j ON e.job_role = j.job_role"""

CONDITIONAL_RATE_SQL = f"""{EMPLOYEES_CTE}
SELECT count(*) AS employees, count(*) FILTER (WHERE attrition = 'Yes') AS leavers,
       {_rate_sql("attrition = 'Yes'")} AS attrition_rate, {_rate_sql("over_time = 'Yes'")} AS overtime_rate
FROM employees"""

HR_KPIS_SQL = f"""{EMPLOYEES_CTE}
SELECT count(*) AS headcount, {_rate_sql("attrition = 'Yes'")} AS attrition_rate,
       avg(monthly_income::DOUBLE) AS avg_monthly_income, avg(job_satisfaction::DOUBLE) AS avg_job_satisfaction
FROM employees"""

# The headline measures of the Sales department only; a NULL department never matches the filter.
HR_KPIS_FILTERED_SQL = HR_KPIS_SQL + "\nWHERE department = 'Sales'"

RATE_BY_AGE_GROUP_SQL = f"""{EMPLOYEES_CTE}
SELECT age_group, count(*) AS employees, count(*) FILTER (WHERE attrition = 'Yes') AS leavers,
       {_rate_sql("attrition = 'Yes'")} AS attrition_rate
FROM employees GROUP BY age_group"""

MEASURES_BY_SELECTOR_SQL = f"""{EMPLOYEES_CTE},
long AS ({_long_sql(SELECTOR_DIMENSIONS, "attrition, monthly_income", "dimension")})
SELECT dimension, value, count(*) AS employees, {_rate_sql("attrition = 'Yes'")} AS attrition_rate,
       avg(monthly_income::DOUBLE) AS avg_monthly_income
FROM long GROUP BY dimension, value"""

MEASURES_BY_SELECTOR_SINGLE_SQL = f"""{EMPLOYEES_CTE},
long AS ({_long_sql(["job_level"], "attrition, monthly_income", "dimension")})
SELECT dimension, value, count(*) AS employees, {_rate_sql("attrition = 'Yes'")} AS attrition_rate,
       avg(monthly_income::DOUBLE) AS avg_monthly_income
FROM long GROUP BY dimension, value"""

LEVEL_ANOMALIES_SQL = f"""{EMPLOYEES_CTE},
per_level AS (
  SELECT job_level, count(*) AS employees, {_rate_sql("attrition = 'Yes'")} AS attrition_rate,
         {_rate_sql("over_time = 'Yes'")} AS overtime_rate,
         avg(work_life_balance::DOUBLE) AS avg_work_life_balance,
         avg(years_since_last_promotion::DOUBLE) AS avg_years_since_last_promotion,
         avg(total_working_years::DOUBLE) AS avg_total_working_years,
         avg(num_companies_worked::DOUBLE) AS avg_num_companies_worked
  FROM employees WHERE job_level IS NOT NULL GROUP BY job_level),
neighbours AS (
  SELECT *, lag(attrition_rate) OVER (ORDER BY job_level) AS below,
         lead(attrition_rate) OVER (ORDER BY job_level) AS above FROM per_level)
SELECT job_level, employees, attrition_rate,
       coalesce(below IS NOT NULL AND above IS NOT NULL AND attrition_rate > below AND attrition_rate > above,
                false) AS is_peak,
       overtime_rate, avg_work_life_balance, avg_years_since_last_promotion, avg_total_working_years,
       avg_num_companies_worked
FROM neighbours"""


def _influencer_ctes(min_rows: int) -> str:
    cat_long = _long_sql(INFLUENCER_CATEGORICAL, "(attrition IS NOT DISTINCT FROM 'Yes')::INTEGER AS y")
    num_long = "\nUNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS t, (attrition IS NOT DISTINCT FROM 'Yes')::INTEGER AS y "
        f"FROM employees" for f in INFLUENCER_NUMERIC)
    return f"""{EMPLOYEES_CTE},
cat_counts AS (SELECT feature, value, count(*) AS n, sum(y) AS pos FROM ({cat_long}) WHERE value IS NOT NULL
               GROUP BY feature, value),
cat_sides AS (SELECT feature, '= ' || value AS condition, n AS rows, pos,
                     sum(n) OVER (PARTITION BY feature) - n AS rest_n,
                     sum(pos) OVER (PARTITION BY feature) - pos AS rest_pos FROM cat_counts),
num_counts AS (SELECT feature, t, count(*) AS n, sum(y) AS pos FROM ({num_long}) WHERE t IS NOT NULL
               GROUP BY feature, t),
num_running AS (
  SELECT feature, t,
         sum(n) OVER (PARTITION BY feature ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le_n,
         sum(pos) OVER (PARTITION BY feature ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le_pos,
         sum(n) OVER (PARTITION BY feature) AS all_n, sum(pos) OVER (PARTITION BY feature) AS all_pos
  FROM num_counts),
num_sides AS (
  SELECT feature, t, '<=' AS direction, le_n AS rows, le_pos AS pos, all_n - le_n AS rest_n,
         all_pos - le_pos AS rest_pos FROM num_running
  UNION ALL
  SELECT feature, t, '>' AS direction, all_n - le_n, all_pos - le_pos, le_n, le_pos FROM num_running),
cat_scored AS (
  SELECT feature, condition, rows, pos::DOUBLE / rows AS rate, rest_pos::DOUBLE / rest_n AS rest_rate
  FROM cat_sides WHERE rows >= {min_rows} AND rest_n >= {min_rows}),
num_scored AS (
  SELECT feature, t, direction, rows, pos::DOUBLE / rows AS rate, rest_pos::DOUBLE / rest_n AS rest_rate
  FROM num_sides WHERE rows >= {min_rows} AND rest_n >= {min_rows}),
num_best AS (
  SELECT * FROM (
    SELECT *, CASE WHEN rest_rate <> 0 THEN rate / rest_rate END AS lift,
           row_number() OVER (PARTITION BY feature
                              ORDER BY CASE WHEN rest_rate <> 0 THEN rate / rest_rate END DESC NULLS LAST,
                                       t ASC, direction ASC) AS rn
    FROM num_scored) WHERE rn = 1)"""


def _key_influencers_sql(min_rows: int) -> str:
    return f"""{_influencer_ctes(min_rows)}
SELECT feature, condition, rows, rate, rest_rate, CASE WHEN rest_rate <> 0 THEN rate / rest_rate END AS lift
FROM cat_scored
UNION ALL
SELECT feature, direction || ' ' || CAST(CAST(t AS BIGINT) AS VARCHAR), rows, rate, rest_rate, lift FROM num_best"""


KEY_INFLUENCERS_SQL = _key_influencers_sql(DEFAULT_MIN_ROWS)
KEY_INFLUENCERS_MIN_ROWS_SQL = _key_influencers_sql(STRICT_MIN_ROWS)


def _segment_conditions_sql() -> str:
    cats = [f"SELECT emp_id, '{f}' AS feature, '{f} = ' || CAST({f} AS VARCHAR) AS label, y FROM flagged "
            f"WHERE {f} IS NOT NULL" for f in INFLUENCER_CATEGORICAL]
    nums = [f"SELECT e.emp_id, c.feature, c.feature || ' ' || c.direction || ' ' || CAST(CAST(c.t AS BIGINT) AS VARCHAR), "
            f"e.y FROM flagged e JOIN num_best c ON c.feature = '{f}' AND "
            f"((c.direction = '<=' AND CAST(e.{f} AS DOUBLE) <= c.t) OR (c.direction = '>' AND CAST(e.{f} AS DOUBLE) > c.t))"
            for f in INFLUENCER_NUMERIC]
    return "\nUNION ALL ".join(cats + nums)


TOP_SEGMENTS_SQL = f"""{_influencer_ctes(DEFAULT_MIN_ROWS)},
flagged AS (SELECT *, (attrition IS NOT DISTINCT FROM 'Yes')::INTEGER AS y FROM employees),
conds AS ({_segment_conditions_sql()}),
pairs AS (SELECT a.label || ' and ' || b.label AS segment, a.y
          FROM conds a JOIN conds b ON a.emp_id = b.emp_id AND a.feature < b.feature),
overall AS (SELECT count(*)::DOUBLE AS n, sum(y)::DOUBLE AS pos FROM flagged),
seg AS (SELECT segment, count(*) AS rows, sum(y)::DOUBLE / count(*) AS rate FROM pairs GROUP BY segment
        HAVING count(*) >= {DEFAULT_MIN_ROWS})
SELECT segment, rows, rows / overall.n AS share, rate, rate - overall.pos / overall.n AS gap
FROM seg, overall ORDER BY rate DESC, rows DESC, segment ASC LIMIT 10"""


def _decomposition_sql(dims: list[str], depth: int, min_rows: int, fixed_order: bool = False) -> str:
    long = "\nUNION ALL ".join(
        f"SELECT emp_id, '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, "
        f"(attrition IS NOT DISTINCT FROM 'Yes')::INTEGER AS y FROM employees" for d in dims)
    parts = [f"{EMPLOYEES_CTE},\nlong AS ({long})"]
    used = []
    depth = min(depth, len(dims)) if fixed_order else depth
    for level in range(1, depth + 1):
        where = []
        if level > 1:
            where.append(f"emp_id IN (SELECT emp_id FROM g{level - 1})")
            if not fixed_order:
                where.append("dimension NOT IN (" + " UNION ALL ".join(f"SELECT dimension FROM c{u}" for u in used) + ")")
        if fixed_order:
            where.append(f"dimension = '{dims[level - 1]}'")
        clause = ("WHERE " + " AND ".join(where)) if where else ""
        parts.append(
            f"l{level} AS (SELECT {level} AS level, dimension, value, count(*) AS rows, "
            f"sum(y)::DOUBLE / count(*) AS measure FROM long {clause} GROUP BY dimension, value)")
        parts.append(
            f"c{level} AS (SELECT dimension, value FROM l{level} WHERE rows >= {min_rows} "
            f"ORDER BY measure DESC, dimension ASC, value ASC NULLS FIRST LIMIT 1)")
        scope = f" AND l.emp_id IN (SELECT emp_id FROM g{level - 1})" if level > 1 else ""
        parts.append(
            f"g{level} AS (SELECT l.emp_id FROM long l JOIN c{level} c ON l.dimension = c.dimension "
            f"AND l.value IS NOT DISTINCT FROM c.value{scope})")
        used.append(level)
    selects = "\nUNION ALL ".join(
        f"SELECT CAST(level AS INTEGER) AS level, dimension, value, rows, measure, "
        f"EXISTS (SELECT 1 FROM c{lv} c WHERE c.dimension = l.dimension AND c.value IS NOT DISTINCT FROM l.value) "
        f"AS chosen, rows < {min_rows} AS small FROM l{lv} l" for lv in range(1, depth + 1))
    return ",\n".join(parts) + "\n" + selects


DECOMPOSITION_TREE_SQL = _decomposition_sql(DECOMPOSITION_DIMENSIONS, 3, DEFAULT_MIN_ROWS)
DECOMPOSITION_TREE_FIXED_ORDER_SQL = _decomposition_sql(DECOMPOSITION_DIMENSIONS, 3, DEFAULT_MIN_ROWS, fixed_order=True)

SEGMENT_PROFILE_SQL = f"""{EMPLOYEES_CTE},
long AS ({_long_sql(PROFILE_FEATURES,
                    "(coalesce(over_time = 'Yes', false) AND coalesce(job_level = 1, false))::INTEGER AS in_seg")}),
counts AS (SELECT feature, value, count(*) AS n, sum(in_seg) AS n_in FROM long GROUP BY feature, value)
SELECT feature, value,
       coalesce(n_in::DOUBLE / nullif(sum(n_in) OVER (PARTITION BY feature), 0)::DOUBLE, 0.0) AS share_in,
       n::DOUBLE / (sum(n) OVER (PARTITION BY feature))::DOUBLE AS share_all
FROM counts"""
