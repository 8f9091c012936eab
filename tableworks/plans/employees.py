"""Employee database reports: hires in an interval, salaries per department, top earners,
managers, titles and tenure.

The salary history and the department history are both many rows per employee. Joining
them directly multiplies rows (every salary record times every assignment). Instead each
history is first reduced per employee -- salary sum, non-null count and row count, and
assignment count per department -- and the products are formed from those totals, which
gives the same means without materialising the pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.dates import as_of_column, days_between
from tableworks.operators.joins import join_tables, join_using
from tableworks.operators.latest import first_per_key
from tableworks.operators.ordering import top_k
from tableworks.tables import read_table

HIRED_AFTER = dt.date(1999, 1, 1)
HIRED_BEFORE = dt.date(2000, 1, 1)
TOP_EARNERS = 10
TENURE_AS_OF = dt.date(2026, 1, 1)
SHIFT_DAYS = 90

EMPLOYEE_TABLES = ["employees", "departments", "dept_emp", "dept_manager", "salaries", "titles"]


def hired_between(employees: DataFrame, lo: dt.date = HIRED_AFTER, hi: dt.date = HIRED_BEFORE) -> DataFrame:
    """Employees hired strictly after ``lo`` and strictly before ``hi``."""
    return employees.where((F.col("hire_date") > F.lit(lo)) & (F.col("hire_date") < F.lit(hi)))


def hired_between_count(employees: DataFrame, lo: dt.date = HIRED_AFTER,
                        hi: dt.date = HIRED_BEFORE) -> DataFrame:
    """One row: ``hires``, the number of employee rows hired strictly inside (lo, hi)."""
    return hired_between(employees, lo, hi).agg(F.count(F.lit(1)).alias("hires"))


def _salary_totals(salaries: DataFrame) -> DataFrame:
    return salaries.groupBy("emp_no").agg(
        F.sum(F.col("salary").cast("bigint")).alias("salary_sum"),
        F.count("salary").alias("salary_n"),
    )


def dept_salary_totals(employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame,
                       lo: dt.date = HIRED_AFTER, hi: dt.date = HIRED_BEFORE) -> DataFrame:
    """Per dept_no: exact sum and count of non-null salary values over every
    (hire, assignment, salary record) triple of employees hired inside (lo, hi)."""
    hires = hired_between(employees, lo, hi).groupBy("emp_no").agg(F.count(F.lit(1)).alias("m"))
    # Only the hires' histories are aggregated: both are cut to the hired emp_no values
    # first. Adaptive execution broadcasts the hires when they turn out small.
    hired = hires.select("emp_no")
    own_salaries = salaries.join(hired, "emp_no", "left_semi")
    own_assignments = dept_emp.join(hired, "emp_no", "left_semi")
    assignments = own_assignments.groupBy("emp_no", "dept_no").agg(F.count(F.lit(1)).alias("k"))
    per_emp = hires.join(_salary_totals(own_salaries), "emp_no").join(assignments, "emp_no")
    weight = (F.col("m") * F.col("k")).cast("decimal(38,0)")
    return per_emp.groupBy("dept_no").agg(
        F.sum(weight * F.col("salary_sum")).alias("salary_sum"),
        F.sum(weight * F.col("salary_n")).alias("salary_n"),
    )


def _mean(total: str = "salary_sum", count: str = "salary_n"):
    return F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))


def dept_avg_salary_for_hires(employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame,
                              lo: dt.date = HIRED_AFTER, hi: dt.date = HIRED_BEFORE) -> DataFrame:
    """Mean salary record per department over employees hired inside (lo, hi); an
    employee in two departments counts in both. Unknown dept_no values stay in."""
    totals = dept_salary_totals(employees, dept_emp, salaries, lo, hi)
    return totals.select("dept_no", _mean().alias("avg_salary"))


def best_paying_department(employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame,
                           departments: DataFrame, lo: dt.date = HIRED_AFTER,
                           hi: dt.date = HIRED_BEFORE) -> DataFrame:
    """The department name with the highest mean salary record among hires inside
    (lo, hi); ties go to the smaller name. No row when no group has a salary."""
    totals = dept_salary_totals(employees, dept_emp, salaries, lo, hi)
    named = join_tables(totals, departments.select("dept_no", "dept_name"), "dept_no")
    by_name = named.groupBy("dept_name").agg(
        F.sum("salary_sum").alias("salary_sum"), F.sum("salary_n").alias("salary_n"))
    ranked = by_name.select(_mean().alias("payments"), "dept_name").where(F.col("payments").isNotNull())
    return top_k(ranked, [F.col("payments").desc(), F.col("dept_name").asc()], 1)


def max_salary_per_employee(employees: DataFrame, salaries: DataFrame, keep_all: bool = False) -> DataFrame:
    """Every employee with a salary record, plus ``maxSalary``, the largest non-null
    salary of that emp_no. ``keep_all`` also keeps employees without records."""
    top = salaries.groupBy("emp_no").agg(F.max("salary").alias("maxSalary"))
    joined = employees.join(top, "emp_no", "left" if keep_all else "inner")
    return joined.select(*employees.columns, "maxSalary")


def never_managers(employees: DataFrame, dept_manager: DataFrame) -> DataFrame:
    """Employees whose emp_no occurs in no manager record."""
    return join_tables(employees, dept_manager.select("emp_no"), "emp_no", how="left_anti")


def top_earners(employees: DataFrame, salaries: DataFrame, k: int = TOP_EARNERS) -> DataFrame:
    """The ``k`` employees with the largest non-null maximum salary, ties to the smaller
    emp_no: columns emp_no, maxSalary."""
    maxima = (salaries.groupBy("emp_no").agg(F.max("salary").alias("maxSalary"))
              .where(F.col("maxSalary").isNotNull())
              .join(employees.select("emp_no"), "emp_no", "left_semi"))
    return top_k(maxima, [F.col("maxSalary").desc(), F.col("emp_no").asc()], k)


def _titles_of(top: DataFrame, titles: DataFrame) -> DataFrame:
    # ``top`` holds at most k rows, a proven bound, so it is broadcast.
    return titles.join(F.broadcast(top), "emp_no")


def best_paid_titles(employees: DataFrame, salaries: DataFrame, titles: DataFrame,
                     k: int = TOP_EARNERS) -> DataFrame:
    """Each distinct title ever held by the ``k`` best-paid employees, with the latest
    non-null end date of that employee and title."""
    held = _titles_of(top_earners(employees, salaries, k), titles)
    return (held.groupBy("emp_no", "maxSalary", "title")
            .agg(F.max("to_date").alias("last_to_date"))
            .select("emp_no", "maxSalary", "title", "last_to_date"))


def best_paid_latest_title(employees: DataFrame, salaries: DataFrame, titles: DataFrame,
                           k: int = TOP_EARNERS) -> DataFrame:
    """The most recent title of each of the ``k`` best-paid employees: latest end date,
    a null end date (a current title) counting as latest, ties to the smaller title."""
    held = _titles_of(top_earners(employees, salaries, k), titles).select(
        "emp_no", "maxSalary", "title", F.col("to_date").alias("last_to_date"))
    order = [F.col("last_to_date").isNotNull(), -F.unix_date("last_to_date"), F.col("title")]
    return first_per_key(held, ["emp_no"], order)


def title_last_dates(titles: DataFrame) -> DataFrame:
    """Latest non-null end date per (emp_no, exact title)."""
    return titles.groupBy("emp_no", "title").agg(F.max("to_date").alias("last_to_date"))


def employee_tenure(employees: DataFrame, as_of: dt.date | str | None = None,
                    n_days: int = SHIFT_DAYS) -> DataFrame:
    """Days from hire to ``as_of`` (today if None), and the hire date moved ``n_days``
    each way."""
    ref = as_of_column(as_of)
    return employees.select(
        "emp_no", "hire_date",
        days_between(ref, F.col("hire_date")).alias("tenure_days"),
        F.date_add("hire_date", n_days).alias("hire_plus"),
        F.date_sub("hire_date", n_days).alias("hire_minus"),
    )


EMPLOYEE_DEPARTMENT_COLUMNS = ["emp_no", "birth_date", "first_name", "last_name", "gender",
                               "hire_date", "de_emp_no", "dept_no", "from_date", "to_date"]


def employee_department_sql(spark: SparkSession, employees: DataFrame, dept_emp: DataFrame,
                            employees_view: str = "employees", dept_emp_view: str = "dept_emp") -> DataFrame:
    """Employees paired with their assignments by a SQL comma join over session views.

    Spark plans the comma join with its ``WHERE`` equality as an equi-join. The
    assignment columns come back renamed so that no name repeats.
    """
    employees.createOrReplaceTempView(employees_view)
    dept_emp.createOrReplaceTempView(dept_emp_view)
    joined = spark.sql(f"SELECT * FROM {employees_view} e, {dept_emp_view} d WHERE e.emp_no = d.emp_no")
    return joined.toDF(*EMPLOYEE_DEPARTMENT_COLUMNS)


def dept_join(dept_emp: DataFrame, departments: DataFrame, how: str = "inner") -> DataFrame:
    """Assignments joined to departments on dept_no; the right key comes back as
    ``dept_no_right``. Departments are a small fixed table, so they are broadcast after a
    bounded size check and the skewed assignment side is never shuffled, for outer joins
    as well."""
    return join_tables(dept_emp, departments, "dept_no", how=how)


def dept_join_on_shared_key(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner join on the shared column name; dept_no appears once, first."""
    return join_using(dept_emp, departments, "dept_no")


def dept_join_renamed_key(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Right key renamed dept_id before the join, so both keys stay."""
    return join_tables(dept_emp, departments.withColumnRenamed("dept_no", "dept_id"), "dept_no", "dept_id")


def dept_join_drop_right_key(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner join, then the right side's copy of dept_no is dropped."""
    return dept_join(dept_emp, departments).drop("dept_no_right")


# Employee-keyed tables and the key they are bucketed on in the warehouse.
EMPLOYEE_BUCKET_KEYS = {"employees": ["emp_no"], "salaries": ["emp_no"], "titles": ["emp_no"],
                        "dept_emp": ["emp_no"], "dept_manager": ["emp_no"]}


def store_employee_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                          buckets: int = 64) -> dict[str, DataFrame]:
    """Stores the employee tables in ``database``, the emp_no-keyed ones bucketed on
    emp_no into ``buckets`` buckets, and returns them read back from the catalog.

    Reports over the stored tables join and group on emp_no without shuffling them.
    """
    from tableworks.sources.catalog import quote_name, store_bucketed, store_table

    out = {}
    for name, df in tables.items():
        target = f"{quote_name(database)}.{quote_name(name)}"
        keys = EMPLOYEE_BUCKET_KEYS.get(name)
        if keys:
            store_bucketed(df, target, keys, buckets)
        else:
            store_table(df, target)
        out[name] = spark.table(target)
    return out


def employee_tables_from_database(spark: SparkSession, url: str, schema: str | None = None,
                                  num_partitions: int = 32, **options) -> dict[str, DataFrame]:
    """The six employee tables read from a relational database; the emp_no-keyed ones
    are read in parallel ranges of emp_no, the small departments table in one read."""
    from tableworks.sources.jdbc import read_jdbc_table, read_partitioned

    tables = {}
    for name in EMPLOYEE_TABLES:
        if name in EMPLOYEE_BUCKET_KEYS:
            tables[name] = read_partitioned(spark, url, name, "emp_no", num_partitions, schema, **options)
        else:
            tables[name] = read_jdbc_table(spark, url, name, schema=schema, **options)
    return tables


def best_paying_department_from_database(spark: SparkSession, url: str, schema: str | None = None,
                                         lo: dt.date = HIRED_AFTER, hi: dt.date = HIRED_BEFORE,
                                         **options) -> DataFrame:
    """The best-paying department computed over the employee tables of a database. The
    hire-date bounds are pushed into the database's employees query."""
    t = employee_tables_from_database(spark, url, schema, **options)
    return best_paying_department(t["employees"], t["dept_emp"], t["salaries"], t["departments"], lo, hi)


# ---- jobs over a data folder -------------------------------------------------------------

def _t(spark, folder, name):
    return read_table(spark, folder, name)


def hired_between_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return hired_between_count(_t(spark, folder, "employees"))


def dept_avg_salary_for_hires_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_avg_salary_for_hires(_t(spark, folder, "employees"), _t(spark, folder, "dept_emp"),
                                     _t(spark, folder, "salaries"))


def best_paying_department_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_paying_department(_t(spark, folder, "employees"), _t(spark, folder, "dept_emp"),
                                  _t(spark, folder, "salaries"), _t(spark, folder, "departments"))


def max_salary_per_employee_job(spark: SparkSession, folder: str) -> DataFrame:
    return max_salary_per_employee(_t(spark, folder, "employees"), _t(spark, folder, "salaries"))


def never_managers_job(spark: SparkSession, folder: str) -> DataFrame:
    return never_managers(_t(spark, folder, "employees"), _t(spark, folder, "dept_manager"))


def best_paid_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_paid_titles(_t(spark, folder, "employees"), _t(spark, folder, "salaries"),
                            _t(spark, folder, "titles"))


def best_paid_latest_title_job(spark: SparkSession, folder: str) -> DataFrame:
    return best_paid_latest_title(_t(spark, folder, "employees"), _t(spark, folder, "salaries"),
                                  _t(spark, folder, "titles"))


def title_last_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_last_dates(_t(spark, folder, "titles"))


def employee_tenure_job(spark: SparkSession, folder: str) -> DataFrame:
    return employee_tenure(_t(spark, folder, "employees"), as_of=TENURE_AS_OF)


def employee_department_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    return employee_department_sql(spark, _t(spark, folder, "employees"), _t(spark, folder, "dept_emp"))


def _dept(spark, folder):
    return _t(spark, folder, "dept_emp"), _t(spark, folder, "departments")


def dept_join_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_join(*_dept(spark, folder), how="inner")


def dept_join_left_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_join(*_dept(spark, folder), how="left")


def dept_join_right_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_join(*_dept(spark, folder), how="right")


def dept_join_full_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_join(*_dept(spark, folder), how="full")


def dept_join_semi_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_join(*_dept(spark, folder), how="left_semi")


def dept_join_anti_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_join(*_dept(spark, folder), how="left_anti")


def dept_join_using_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_join_on_shared_key(*_dept(spark, folder))


def dept_join_renamed_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_join_renamed_key(*_dept(spark, folder))


def dept_join_drop_right_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return dept_join_drop_right_key(*_dept(spark, folder))


# ---- expected results as SQL over the same tables ------------------------------------------

HIRED_BETWEEN_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS hires FROM employees
WHERE hire_date > DATE '1999-01-01' AND hire_date < DATE '2000-01-01'
"""

DEPT_AVG_SALARY_FOR_HIRES_SQL = """
SELECT d.dept_no, avg(s.salary) AS avg_salary
FROM employees e JOIN dept_emp d ON e.emp_no = d.emp_no JOIN salaries s ON e.emp_no = s.emp_no
WHERE e.hire_date > DATE '1999-01-01' AND e.hire_date < DATE '2000-01-01'
GROUP BY d.dept_no
"""

BEST_PAYING_DEPARTMENT_SQL = """
SELECT avg(s.salary) AS payments, p.dept_name
FROM employees e JOIN dept_emp d ON e.emp_no = d.emp_no JOIN salaries s ON e.emp_no = s.emp_no
JOIN departments p ON d.dept_no = p.dept_no
WHERE e.hire_date > DATE '1999-01-01' AND e.hire_date < DATE '2000-01-01'
GROUP BY p.dept_name HAVING avg(s.salary) IS NOT NULL
ORDER BY payments DESC, p.dept_name LIMIT 1
"""

MAX_SALARY_PER_EMPLOYEE_SQL = """
SELECT e.*, m.maxSalary
FROM employees e JOIN (SELECT emp_no, max(salary) AS maxSalary FROM salaries GROUP BY emp_no) m
ON e.emp_no = m.emp_no
"""

NEVER_MANAGERS_SQL = """
SELECT * FROM employees e WHERE NOT EXISTS (SELECT 1 FROM dept_manager m WHERE m.emp_no = e.emp_no)
"""

_TOP_EARNERS_CTE = """
WITH top AS (
  SELECT emp_no, max(salary) AS maxSalary FROM salaries
  WHERE emp_no IN (SELECT emp_no FROM employees)
  GROUP BY emp_no HAVING max(salary) IS NOT NULL
  ORDER BY maxSalary DESC, emp_no LIMIT 10)
"""

BEST_PAID_TITLES_SQL = _TOP_EARNERS_CTE + """
SELECT t.emp_no, top.maxSalary, t.title, max(t.to_date) AS last_to_date
FROM top JOIN titles t ON t.emp_no = top.emp_no
GROUP BY t.emp_no, top.maxSalary, t.title
"""

BEST_PAID_LATEST_TITLE_SQL = _TOP_EARNERS_CTE + """
SELECT emp_no, maxSalary, title, last_to_date FROM (
  SELECT t.emp_no, top.maxSalary, t.title, t.to_date AS last_to_date,
         row_number() OVER (PARTITION BY t.emp_no ORDER BY t.to_date DESC NULLS FIRST, t.title) AS rn
  FROM top JOIN titles t ON t.emp_no = top.emp_no) ranked
WHERE rn = 1
"""

TITLE_LAST_DATES_SQL = """
SELECT emp_no, title, max(to_date) AS last_to_date FROM titles GROUP BY emp_no, title
"""

EMPLOYEE_TENURE_SQL = """
SELECT emp_no, hire_date, CAST(date_diff('day', hire_date, DATE '2026-01-01') AS INTEGER) AS tenure_days,
       CAST(hire_date + 90 AS DATE) AS hire_plus, CAST(hire_date - 90 AS DATE) AS hire_minus
FROM employees
"""

EMPLOYEE_DEPARTMENT_SQL = """
SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date,
       d.emp_no AS de_emp_no, d.dept_no, d.from_date, d.to_date
FROM employees e, dept_emp d WHERE e.emp_no = d.emp_no
"""

_DEPT_PAIRS = "SELECT e.*, d.dept_no AS dept_no_right, d.dept_name FROM dept_emp e {kind} JOIN departments d ON e.dept_no = d.dept_no"
DEPT_JOIN_INNER_SQL = _DEPT_PAIRS.format(kind="INNER")
DEPT_JOIN_LEFT_SQL = _DEPT_PAIRS.format(kind="LEFT")
DEPT_JOIN_RIGHT_SQL = _DEPT_PAIRS.format(kind="RIGHT")
DEPT_JOIN_FULL_SQL = _DEPT_PAIRS.format(kind="FULL")
DEPT_JOIN_SEMI_SQL = "SELECT * FROM dept_emp e WHERE EXISTS (SELECT 1 FROM departments d WHERE d.dept_no = e.dept_no)"
DEPT_JOIN_ANTI_SQL = "SELECT * FROM dept_emp e WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_no = e.dept_no)"
DEPT_JOIN_USING_SQL = """
SELECT e.dept_no, e.emp_no, e.from_date, e.to_date, d.dept_name FROM dept_emp e JOIN departments d ON e.dept_no = d.dept_no
"""
DEPT_JOIN_RENAMED_KEY_SQL = """
SELECT e.*, d.dept_no AS dept_id, d.dept_name FROM dept_emp e JOIN departments d ON e.dept_no = d.dept_no
"""
DEPT_JOIN_DROP_RIGHT_KEY_SQL = """
SELECT e.*, d.dept_name FROM dept_emp e JOIN departments d ON e.dept_no = d.dept_no
"""
