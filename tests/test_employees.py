import datetime as dt

import pytest
from pyspark.sql import Row

from tableworks.plans import employees as emp
from tests.helpers import assert_same_rows

JOBS = [
    (emp.hired_between_count_job, emp.HIRED_BETWEEN_COUNT_SQL),
    (emp.dept_avg_salary_for_hires_job, emp.DEPT_AVG_SALARY_FOR_HIRES_SQL),
    (emp.best_paying_department_job, emp.BEST_PAYING_DEPARTMENT_SQL),
    (emp.max_salary_per_employee_job, emp.MAX_SALARY_PER_EMPLOYEE_SQL),
    (emp.never_managers_job, emp.NEVER_MANAGERS_SQL),
    (emp.best_paid_titles_job, emp.BEST_PAID_TITLES_SQL),
    (emp.best_paid_latest_title_job, emp.BEST_PAID_LATEST_TITLE_SQL),
    (emp.title_last_dates_job, emp.TITLE_LAST_DATES_SQL),
    (emp.employee_tenure_job, emp.EMPLOYEE_TENURE_SQL),
    (emp.employee_department_sql_job, emp.EMPLOYEE_DEPARTMENT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


def _emp(spark, rows):
    return spark.createDataFrame(rows, "emp_no bigint, hire_date date")


def test_hire_boundaries_excluded(spark):
    e = _emp(spark, [(1, dt.date(1999, 1, 1)), (2, dt.date(1999, 1, 2)), (3, dt.date(2000, 1, 1)),
                     (4, dt.date(1999, 12, 31))])
    assert emp.hired_between_count(e).collect() == [Row(hires=2)]


def test_dept_mean_counts_every_pair(spark):
    e = _emp(spark, [(1, dt.date(1999, 6, 1)), (2, dt.date(1999, 7, 1)), (3, dt.date(1990, 1, 1))])
    de = spark.createDataFrame([(1, "d1"), (1, "d2"), (2, "d1"), (2, "d1"), (3, "d1")],
                               "emp_no bigint, dept_no string")
    sal = spark.createDataFrame([(1, 100), (1, 200), (2, 1000), (2, None), (3, 5)],
                                "emp_no bigint, salary int")
    got = {r.dept_no: r.avg_salary for r in emp.dept_avg_salary_for_hires(e, de, sal).collect()}
    # d1: employee 1 once (100, 200), employee 2 twice (1000 twice) -> 2300 / 4
    assert got == {"d1": 2300 / 4, "d2": 150.0}
    depts = spark.createDataFrame([("d1", "B"), ("d2", "A")], "dept_no string, dept_name string")
    best = emp.best_paying_department(e, de, sal, depts).collect()
    assert best == [Row(payments=575.0, dept_name="B")]


def test_best_paying_department_none_without_salaries(spark):
    e = _emp(spark, [(1, dt.date(1999, 6, 1))])
    de = spark.createDataFrame([(1, "d1")], "emp_no bigint, dept_no string")
    sal = spark.createDataFrame([(1, None)], "emp_no bigint, salary int")
    depts = spark.createDataFrame([("d1", "A")], "dept_no string, dept_name string")
    assert emp.best_paying_department(e, de, sal, depts).collect() == []


def test_latest_title_null_end_is_current(spark):
    e = _emp(spark, [(1, dt.date(1990, 1, 1)), (2, dt.date(1990, 1, 1))])
    sal = spark.createDataFrame([(1, 10), (2, 20)], "emp_no bigint, salary int")
    titles = spark.createDataFrame(
        [(1, "b", dt.date(2000, 1, 1)), (1, "a", None), (1, "c", dt.date(2010, 1, 1)),
         (2, "z", dt.date(2001, 1, 1)), (2, "y", dt.date(2001, 1, 1))],
        "emp_no bigint, title string, to_date date")
    got = {r.emp_no: (r.title, r.last_to_date) for r in emp.best_paid_latest_title(e, sal, titles).collect()}
    assert got == {1: ("a", None), 2: ("y", dt.date(2001, 1, 1))}
