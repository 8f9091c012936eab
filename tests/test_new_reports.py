"""Payroll, sales, stage times, returns and settings-driven reports against SQL."""

from __future__ import annotations

import statistics

import pytest

from tableworks.plans import order_reports, payroll, settings_reports, stocks
from tests.helpers import assert_same_rows

CASES = [
    (stocks.stock_returns_job, stocks.STOCK_RETURNS_SQL),
    (payroll.department_payroll_job, payroll.DEPARTMENT_PAYROLL_SQL),
    (order_reports.order_sales_report_job, order_reports.ORDER_SALES_REPORT_SQL),
    (order_reports.order_stage_times_job, order_reports.ORDER_STAGE_TIMES_SQL),
    (settings_reports.movie_text_report_job, settings_reports.MOVIE_TEXT_REPORT_SQL),
    (settings_reports.movie_rule_audit_job, settings_reports.MOVIE_RULE_AUDIT_SQL),
    (settings_reports.movies_stamped_load_job, settings_reports.MOVIES_STAMPED_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_stage_times_have_exact_medians_in_bounded_memory(spark):
    day = 86_400_000_000
    durations = {"even": [5, 7, 900 * day, 901 * day], "odd": [3 * day, 3 * day + 1, 3 * day + 2], "equal": [4, 4, 4, 9],
                 "apart": [1, 40 * day], "one": [0]}
    rows = [(f"{name}{k}", at, status) for name, values in durations.items() for k, value in enumerate(values)
            for at, status in ((0, "a"), (value, f"b {name}"))]
    rows += [("untimed", None, "a"), ("untimed", 5, "b one")]
    orders = spark.createDataFrame(rows, "order_id string, micros long, status string").selectExpr(
        "order_id", "timestamp_micros(micros) AS updated_at", "status")
    times = order_reports.order_stage_times(orders)
    # Spark plans aggregates whose buffer grows with the group, such as its own median, as object aggregates.
    assert "ObjectHashAggregate" not in times._jdf.queryExecution().executedPlan().toString()
    found = {r.to_status[2:]: (r.n_moves, r.median_hours) for r in times.collect()}
    assert found == {name: (len(values) + (name == "one"), pytest.approx(statistics.median(values) / 3.6e9, rel=1e-14))
                     for name, values in durations.items()}


def test_audit_writes_nothing_for_a_bad_rule(spark, tmp_path):
    rows = spark.range(3)
    with pytest.raises(Exception, match="nowhere"):
        settings_reports.rule_audit(rows, {"bad": "nowhere > 1"}, f"{tmp_path}/a", f"{tmp_path}/q")
    assert not (tmp_path / "a").exists() and not (tmp_path / "q").exists()
    counts = settings_reports.rule_audit(rows, {"small": "id < 2"}, f"{tmp_path}/a", f"{tmp_path}/q")
    assert [tuple(r) for r in counts.collect()] == [("small", 2, 1, 0)]
    assert (spark.read.parquet(f"{tmp_path}/a").count(), spark.read.parquet(f"{tmp_path}/q").count()) == (2, 1)


def test_sales_months_are_in_utc(spark, odd):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        months = {r.month for r in order_reports.order_sales_report_job(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.month for r in order_reports.order_sales_report_job(spark, odd).collect()} == months
