"""Payroll of every department on a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.tables import read_table

PAYROLL_DAY = dt.date(2000, 1, 1)


def department_payroll(departments: DataFrame, dept_emp: DataFrame, salaries: DataFrame,
                       as_of: dt.date = PAYROLL_DAY) -> DataFrame:
    """Headcount, payroll and mean salary per department, those without staff included.

    A period is valid from its first day up to, not including, its last one. The latest
    valid salary counts; employees of two departments count fully in both.
    """
    valid = (F.col("from_date") <= F.lit(as_of)) & (F.col("to_date") > F.lit(as_of))
    staff = dept_emp.where(valid).select("dept_no", "emp_no").distinct()
    paid = salaries.where(valid).groupBy("emp_no").agg(F.max_by("salary", "from_date").alias("salary"))
    totals = staff.join(paid, "emp_no", "left").groupBy("dept_no").agg(
        F.count("*").alias("headcount"), F.sum("salary").alias("payroll"), F.avg("salary").alias("avg_salary"))
    return departments.select("dept_no", "dept_name").join(totals, "dept_no", "left").select(
        "dept_no", "dept_name", F.coalesce("headcount", F.lit(0)).alias("headcount"),
        F.coalesce("payroll", F.lit(0)).alias("payroll"), "avg_salary")


def department_payroll_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_payroll(*(read_table(spark, folder, name) for name in ("departments", "dept_emp", "salaries")))


DEPARTMENT_PAYROLL_SQL = """
WITH staff AS (SELECT DISTINCT dept_no, emp_no FROM dept_emp WHERE from_date <= DATE '2000-01-01' AND to_date > DATE '2000-01-01'),
paid AS (SELECT emp_no, salary FROM salaries WHERE from_date <= DATE '2000-01-01' AND to_date > DATE '2000-01-01'
         QUALIFY row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC) = 1)
SELECT d.dept_no, any_value(dept_name) AS dept_name, count(s.emp_no) AS headcount,
       CAST(coalesce(sum(salary), 0) AS BIGINT) AS payroll, avg(salary) AS avg_salary
FROM departments d LEFT JOIN staff s USING (dept_no) LEFT JOIN paid USING (emp_no) GROUP BY d.dept_no
"""
