"""Employees over time: one timeline of each career, staff under each manager, titles by department."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators.overlaps import join_overlapping
from tableworks.session import fresh_folder
from tableworks.tables import read_table

END_OF_TIME = dt.date(9999, 1, 1)
TERMS_UNTIL = dt.date(2026, 1, 1)
TITLES_DAY = dt.date(2000, 1, 1)
LISTED_TITLES = ["Staff", "Senior Staff", "Engineer", "Senior Engineer", "Assistant Engineer", "Technique Leader", "Manager"]


def employee_history(dept_emp: DataFrame, titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """One row per employee and longest stretch of days with the same department, title and salary.

    Where several rows of a table cover a day, the latest begun counts, then the smallest
    value. An employee's periods are cut at every border of one of them; there are at most as
    many pieces as days, however often rows repeat.
    """
    values = {"dept_no": dept_emp, "title": titles, "salary": salaries}
    periods = None
    for name, table in values.items():
        own = table.select("emp_no", "from_date", F.coalesce("to_date", F.lit(END_OF_TIME)).alias("to_date"), F.lit(name).alias("kind"), name)
        periods = own if periods is None else periods.unionByName(own, allowMissingColumns=True)
    periods = periods.where("from_date < to_date").distinct()
    by_day = Window.partitionBy("emp_no").orderBy("day")
    pieces = periods.select("emp_no", F.explode(F.array("from_date", "to_date")).alias("day")).distinct().withColumn(
        "until", F.lead("day").over(by_day))

    def valid(name: str) -> Column:
        latest = F.struct((-F.unix_date("from_date")).alias("age"), F.col(name).isNull().alias("missing"), name)
        return F.min(F.when(F.col("kind") == name, latest))[name].alias(name)

    covered = pieces.join(periods, "emp_no").where("from_date <= day AND day < to_date").groupBy("emp_no", "day", "until").agg(
        *map(valid, values)).where(F.coalesce(F.col("dept_no"), F.col("title"), F.col("salary").cast("string")).isNotNull())
    same = F.lag("until").over(by_day).eqNullSafe(F.col("day"))
    for name in values:
        same = same & F.lag(name).over(by_day).eqNullSafe(F.col(name))
    stretches = covered.withColumn("begins", (~same).cast("int")).withColumn("stretch", F.sum("begins").over(by_day))
    return stretches.groupBy("emp_no", "stretch").agg(
        F.min("day").alias("valid_from"), F.max("until").alias("valid_to"), *(F.first(name).alias(name) for name in values)).drop("stretch")


def manager_terms(dept_manager: DataFrame, dept_emp: DataFrame, as_of: dt.date = TERMS_UNTIL) -> DataFrame:
    """How many others worked in a department during each manager's term, and for how many days.

    Staff are counted by period before they meet the terms, so a pair stands for everyone
    with the same dates, and a department's size doesn't multiply with its managers.
    """
    def days(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.withColumn(start, F.unix_date("from_date")).withColumn(end, F.unix_date(F.least("to_date", F.lit(as_of))))

    person = Window.partitionBy("dept_no", "emp_no")
    rows = days(dept_emp, "s", "e").where("s < e").select("dept_no", "emp_no", "s", "e").distinct()
    # Periods of one person that overlap or touch are one.
    reached = F.max("e").over(person.orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("s") > reached).cast("int"), F.lit(1))
    staff = rows.withColumn("apart", apart).withColumn("period", F.sum("apart").over(person.orderBy("s", "e"))).groupBy(
        "dept_no", "emp_no", "period").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    # Whoever left and came back within a term would count twice; each such gap takes one off.
    gaps = staff.withColumn("back", F.lead("s").over(person.orderBy("s"))).where("back IS NOT NULL").select(
        "dept_no", (F.col("e") - 1).alias("s"), (F.col("back") + 1).alias("e"), F.lit(-1).alias("people"))
    counted = staff.select("dept_no", "s", "e", F.lit(1).alias("people")).unionByName(gaps).groupBy("dept_no", "s", "e", "people").count()

    terms = days(dept_manager.select("dept_no", "emp_no", "from_date", "to_date"), "start", "end")
    shared = F.least("end", "e") - F.greatest("start", "s")
    met = join_overlapping(terms.select("dept_no", "start", "end").distinct(), counted, ["dept_no"], ("start", "end"), ("s", "e"))
    met = met.where("people = 1 OR (start <= s AND e <= end)").groupBy("dept_no", "start", "end").agg(
        F.sum(F.col("people") * F.col("count")).alias("all_staff"),
        F.sum(F.when(F.col("people") == 1, shared * F.col("count"))).alias("all_days"))
    own = terms.distinct().join(staff, ["dept_no", "emp_no"]).where("start < end AND start < e AND s < end").groupBy(
        "dept_no", "emp_no", "from_date", "to_date").agg(F.sum(shared).alias("own_days"))
    term_days = F.greatest(F.col("end") - F.col("start"), F.lit(0))
    result = terms.join(met, ["dept_no", "start", "end"], "left").join(own, ["dept_no", "emp_no", "from_date", "to_date"], "left").select(
        "dept_no", "emp_no", "from_date", "to_date", term_days.alias("term_days"),
        (F.coalesce("all_staff", F.lit(0)) - F.col("own_days").isNotNull().cast("int")).alias("n_staff"),
        (F.coalesce("all_days", F.lit(0)) - F.coalesce("own_days", F.lit(0))).alias("staff_days"))
    return result.withColumn("avg_staff", F.when(F.col("term_days") > 0, F.col("staff_days") / F.col("term_days")))


def _valid(df: DataFrame, as_of: dt.date) -> DataFrame:
    return df.where((F.col("from_date") <= F.lit(as_of)) & (F.col("to_date").isNull() | (F.col("to_date") > F.lit(as_of))))


def _titles_held(dept_emp: DataFrame, titles: DataFrame, as_of: dt.date) -> DataFrame:
    """Each department's employees on a day with each of their titles, in lower case; null if they have none."""
    held = _valid(titles, as_of).select("emp_no", F.lower(F.trim("title")).alias("title")).distinct()
    return _valid(dept_emp, as_of).select("dept_no", "emp_no").distinct().join(held, "emp_no", "left")


def department_title_table(departments: DataFrame, dept_emp: DataFrame, titles: DataFrame, as_of: dt.date = TITLES_DAY,
                           listed: list[str] = LISTED_TITLES) -> DataFrame:
    """Staff of every department on a day, with a column for each listed title, for other titles and for none."""
    names = {title.strip().lower(): title.strip().lower().replace(" ", "_") for title in listed}
    title = F.col("title")
    tests = {name: title == value for value, name in names.items()}
    tests |= {"other_title": ~title.isin(*names), "no_title": title.isNull()}
    people = _titles_held(dept_emp, titles, as_of).groupBy("dept_no", "emp_no").agg(
        *(F.max(F.coalesce(test, F.lit(False))).cast("int").alias(name) for name, test in tests.items()))
    counts = people.groupBy("dept_no").agg(F.count("*").alias("headcount"), *(F.sum(name).alias(name) for name in tests))
    return departments.select("dept_no", "dept_name").join(counts, "dept_no", "left").select(
        "dept_no", "dept_name", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("headcount", *tests)))


def unlisted_titles(dept_emp: DataFrame, titles: DataFrame, as_of: dt.date = TITLES_DAY, listed: list[str] = LISTED_TITLES) -> DataFrame:
    """Titles that staff hold on a day but that have no column of their own, with the number of holders."""
    names = [title.strip().lower() for title in listed]
    return _titles_held(dept_emp, titles, as_of).where(~F.col("title").isin(*names)).groupBy("title").agg(
        F.count_distinct("emp_no").alias("n_employees"))


def employee_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return employee_history(*(read_table(spark, folder, name) for name in ("dept_emp", "titles", "salaries")))


def manager_terms_job(spark: SparkSession, folder: str) -> DataFrame:
    return manager_terms(read_table(spark, folder, "dept_manager"), read_table(spark, folder, "dept_emp"))


def department_title_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table of titles; titles without a column are reported in a table of their own, whose place is logged."""
    departments, dept_emp, titles = (read_table(spark, folder, name) for name in ("departments", "dept_emp", "titles"))
    report = fresh_folder(spark, "unlisted-titles")
    unlisted_titles(dept_emp, titles).write.json(report)
    logging.getLogger(__name__).info("Titles without a column of their own are listed in %s", report)
    return department_title_table(departments, dept_emp, titles)


EMPLOYEE_HISTORY_SQL = """
WITH periods AS (
  SELECT emp_no, from_date, to_date, 'd' AS kind, dept_no, NULL AS title, NULL AS salary FROM dept_emp
  UNION SELECT emp_no, from_date, coalesce(to_date, DATE '9999-01-01'), 't', NULL, title, NULL FROM titles
  UNION SELECT emp_no, from_date, to_date, 's', NULL, NULL, salary FROM salaries),
days AS (SELECT emp_no, from_date AS day FROM periods UNION SELECT emp_no, to_date FROM periods),
pieces AS (SELECT emp_no, day, lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS until FROM days),
covered AS (
  SELECT p.emp_no, day, until,
         first(dept_no ORDER BY from_date DESC, dept_no) FILTER (kind = 'd') AS dept_no,
         first(title ORDER BY from_date DESC, title) FILTER (kind = 't') AS title,
         first(salary ORDER BY from_date DESC, salary NULLS LAST) FILTER (kind = 's') AS salary
  FROM pieces p JOIN periods r ON p.emp_no = r.emp_no AND from_date <= day AND day < to_date GROUP BY ALL),
filled AS (SELECT * FROM covered WHERE dept_no IS NOT NULL OR title IS NOT NULL OR salary IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(until) OVER w = day AND lag(dept_no) OVER w IS NOT DISTINCT FROM dept_no AND
    lag(title) OVER w IS NOT DISTINCT FROM title AND lag(salary) OVER w IS NOT DISTINCT FROM salary THEN 0 ELSE 1 END AS begins
  FROM filled WINDOW w AS (PARTITION BY emp_no ORDER BY day)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY emp_no ORDER BY day) AS stretch FROM marked)
SELECT emp_no, min(day) AS valid_from, max(until) AS valid_to, any_value(dept_no) AS dept_no, any_value(title) AS title,
       any_value(salary) AS salary FROM numbered GROUP BY emp_no, stretch
"""

MANAGER_TERMS_SQL = """
WITH terms AS (SELECT *, greatest(0, date_diff('day', from_date, least(to_date, DATE '2026-01-01'))) AS term_days FROM dept_manager),
met AS (
  SELECT t.dept_no, t.emp_no, t.from_date, e.emp_no AS other, unnest(range(
      greatest(t.from_date, e.from_date), least(t.to_date, e.to_date, DATE '2026-01-01'), INTERVAL 1 DAY)) AS day
  FROM terms t JOIN dept_emp e ON t.dept_no = e.dept_no AND t.emp_no <> e.emp_no),
counted AS (SELECT dept_no, emp_no, from_date, count(DISTINCT other) AS n_staff, count(DISTINCT (other, day)) AS staff_days
            FROM met GROUP BY ALL)
SELECT dept_no, emp_no, from_date, to_date, term_days, coalesce(n_staff, 0) AS n_staff, coalesce(staff_days, 0) AS staff_days,
       CASE WHEN term_days > 0 THEN coalesce(staff_days, 0) / term_days END AS avg_staff
FROM terms LEFT JOIN counted USING (dept_no, emp_no, from_date)
"""

DEPARTMENT_TITLE_TABLE_SQL = """
WITH staff AS (SELECT DISTINCT dept_no, emp_no FROM dept_emp
               WHERE from_date <= DATE '2000-01-01' AND coalesce(to_date > DATE '2000-01-01', true)),
held AS (SELECT DISTINCT emp_no, lower(trim(title)) AS title FROM titles
         WHERE from_date <= DATE '2000-01-01' AND coalesce(to_date > DATE '2000-01-01', true)),
people AS (SELECT * FROM staff LEFT JOIN held USING (emp_no))
SELECT d.dept_no, any_value(dept_name) AS dept_name, count(DISTINCT emp_no) AS headcount,
  count(DISTINCT emp_no) FILTER (title = 'staff') AS staff, count(DISTINCT emp_no) FILTER (title = 'senior staff') AS senior_staff,
  count(DISTINCT emp_no) FILTER (title = 'engineer') AS engineer,
  count(DISTINCT emp_no) FILTER (title = 'senior engineer') AS senior_engineer,
  count(DISTINCT emp_no) FILTER (title = 'assistant engineer') AS assistant_engineer,
  count(DISTINCT emp_no) FILTER (title = 'technique leader') AS technique_leader,
  count(DISTINCT emp_no) FILTER (title = 'manager') AS manager,
  count(DISTINCT emp_no) FILTER (title NOT IN ('staff', 'senior staff', 'engineer', 'senior engineer', 'assistant engineer',
                                               'technique leader', 'manager')) AS other_title,
  count(DISTINCT emp_no) FILTER (title IS NULL) AS no_title
FROM departments d LEFT JOIN people p USING (dept_no) GROUP BY d.dept_no
"""
