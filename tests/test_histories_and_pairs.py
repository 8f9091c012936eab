"""Careers, device activity, baskets and user events against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import json
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableworks.operators.overlaps import join_overlapping
from tableworks.operators.setops import load_changes
from tableworks.plans import baskets, careers, cars, devices, events, orders
from tableworks.session import fresh_folder, list_data_files
from tests.helpers import assert_same_rows, normal_rows

CASES = [
    (careers.employee_history_job, careers.EMPLOYEE_HISTORY_SQL),
    (careers.manager_terms_job, careers.MANAGER_TERMS_SQL),
    (careers.department_title_table_job, careers.DEPARTMENT_TITLE_TABLE_SQL),
    (devices.device_outages_job, devices.DEVICE_OUTAGES_SQL),
    (devices.device_hourly_readings_job, devices.DEVICE_HOURLY_READINGS_SQL),
    (devices.device_activity_spells_job, devices.DEVICE_ACTIVITY_SPELLS_SQL),
    (baskets.products_bought_together_job, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (orders.customer_cohorts_job, orders.CUSTOMER_COHORTS_SQL),
    (events.purchase_last_view_job, events.PURCHASE_LAST_VIEW_SQL),
    (events.event_property_values_job, events.EVENT_PROPERTY_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), path, sql)


def test_history_matches_a_day_by_day_reading(spark):
    draw, first = np.random.default_rng(1), dt.date(2001, 1, 1)

    def made_up_periods(values: list) -> list[tuple]:
        rows = []
        for emp_no in range(12):
            for _ in range(draw.integers(0, 5)):
                start, length = (int(x) for x in draw.integers(0, 40, 2))
                rows += [(emp_no, first + dt.timedelta(start), first + dt.timedelta(start + length - 3), values[draw.integers(len(values))])] * int(draw.integers(1, 3))
        return rows

    tables = [made_up_periods(v) for v in (["d1", "d2"], ["a", "b"], [10, 20, None])]
    dfs = [spark.createDataFrame(rows, f"emp_no long, from_date date, to_date date, {name}")
           for rows, name in zip(tables, ("dept_no string", "title string", "salary int"))]
    expected = []
    for emp_no in range(12):
        before = (None, None, None)
        for day in (first + dt.timedelta(k) for k in range(-3, 90)):
            now = []
            for rows in tables:
                valid = [(-r[1].toordinal(), r[3] is None, r[3]) for r in rows if r[0] == emp_no and r[1] <= day < r[2]]
                now.append(min(valid)[2] if valid else None)
            if tuple(now) != before:
                if any(v is not None for v in before):
                    expected[-1][2] = day
                if any(v is not None for v in now):
                    expected.append([emp_no, day, None, *now])
            before = tuple(now)
    assert sorted(map(tuple, careers.employee_history(*dfs).collect())) == sorted(map(tuple, expected))
    assert len(expected) > 30


def test_overlapping_periods_meet_once_without_comparing_all(spark):
    draw = np.random.default_rng(2)
    sides = [[(k, int(draw.integers(3)), int(a), int(a + n)) for k, (a, n) in enumerate(draw.integers((-90, -5), (90, 60), (150, 2)))] for _ in range(2)]
    left, right = (spark.createDataFrame(rows, f"{n} int, k int, {n}_from int, {n}_to int") for rows, n in zip(sides, "lr"))
    pairs = join_overlapping(left, right, ["k"], ("l_from", "l_to"), ("r_from", "r_to"), width=20)
    expected = [(a[0], b[0]) for a in sides[0] for b in sides[1]
                if a[1] == b[1] and a[2] < a[3] and b[2] < b[3] and max(a[2], b[2]) < min(a[3], b[3])]
    assert sorted(tuple(r) for r in pairs.select("l", "r").collect()) == sorted(expected)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_terms_count_returning_staff_once(spark):
    day = dt.date.fromisoformat
    managers = [("d1", 1, day("2001-01-01"), day("2001-12-31")), ("d1", 2, day("2030-01-01"), day("9999-01-01"))]
    staff = [("d1", 1, day("2000-01-01"), day("9999-01-01")), ("d1", 3, day("2000-06-01"), day("2001-01-11")),
             ("d1", 3, day("2001-02-01"), day("2001-02-11")), ("d1", 3, day("2001-02-05"), day("2001-02-21")),
             ("d1", 4, day("2001-12-30"), day("9999-01-01")), ("d2", 5, day("2001-01-01"), day("9999-01-01"))]
    managers, staff = (spark.createDataFrame(rows, "dept_no string, emp_no long, from_date date, to_date date") for rows in (managers, staff))
    rows = {r.emp_no: r for r in careers.manager_terms(managers, staff).collect()}
    assert (rows[1].term_days, rows[1].n_staff, rows[1].staff_days) == (364, 2, 10 + 20 + 1)
    assert (rows[2].term_days, rows[2].n_staff, rows[2].staff_days, rows[2].avg_staff) == (0, 0, 0, None)


def test_unlisted_titles_are_reported(spark, odd):
    found = careers.unlisted_titles(*(spark.read.parquet(f"{odd}/{name}.parquet") for name in ("dept_emp", "titles")), listed=["Staff"])
    assert {r.title for r in found.collect()} >= {"engineer", "senior staff"}


@pytest.mark.parametrize("seconds", [60, 86_400 * 400])
def test_outages_and_views_are_the_same_in_any_slices(spark, odd, seconds):
    feed, visits = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("device_events", "events"))
    assert_same_rows(devices.device_outages(feed, seconds), odd, devices.DEVICE_OUTAGES_SQL)
    assert_same_rows(events.purchase_last_view(visits, seconds), odd, events.PURCHASE_LAST_VIEW_SQL)


def test_outages_with_copies_and_missing_values(spark):
    at = [None, *(dt.datetime(2024, 1, 1, hour) for hour in range(6))]
    rows = [("a", 9, at[0], "error"), ("a", 1, at[1], " Offline"), ("a", 1, at[1], "online"), ("a", 1, at[1], None), ("a", 2, at[2], " "),
            ("a", 3, at[3], "ERROR"), ("a", 4, at[3], "ok"), ("a", 5, at[4], "zzz"), ("a", 5, at[4], "offline"), ("a", 6, at[6], "error"),
            (None, 1, at[1], "error"), (None, 1, at[1], "error"), (None, 2, at[2], "offline"), (None, 3, at[3], "ok"), ("b", 1, at[1], "ok"), ("c", 1, at[1], None)]
    found = devices.device_outages(spark.createDataFrame(rows, "device string, event_id long, event_time timestamp, status string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", at[0], 9, at[3], 3), ("a", at[4], 5, None, 2), (None, at[1], 1, None, 1), (None, at[2], 2, None, 1)], key=str)
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning(") - plan.count("ReusedExchange") <= 5


def test_views_at_one_time_and_missing_values(spark):
    at = [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 3, 10, 0, 0, 500_000)]
    rows = [(1, at[0], 7, "view"), (2, at[0], 7, "view"), (3, at[1], 7, "view"), (4, at[1], 7, "purchase"), (4, at[1], 7, "purchase"),
            (5, at[0], 7, "purchase"), (6, at[1], None, "purchase"), (7, at[0], None, "view"), (8, None, 7, "purchase"), (9, None, 7, "view")]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string").withColumn("value", F.lit(1.5))
    found = {r.event_id: (r.view_id, r.seconds_since) for r in events.purchase_last_view(df).collect()}
    assert found == {4: (2, 2 * 86_400 + 0.5), 5: (None, None), 6: (None, None), 8: (None, None)}


@pytest.mark.parametrize("follow", [devices.hourly_readings_stream, devices.activity_spells_stream])
def test_feed_summaries_survive_restarts_and_touch_only_their_days(spark, odd, follow):
    rows = spark.read.parquet(f"{odd}/device_events.parquet").where("event_time < '2026-01-05'").coalesce(1).cache()
    results = []
    for cuts in (1, 3):
        work = fresh_folder(spark, "feed-test")
        for k in range(cuts):
            rows.where(F.pmod("event_id", F.lit(cuts)) == k).write.mode("append").parquet(f"{work}/feed")
            result = follow(spark, f"{work}/feed", f"{work}/state", f"{work}/checkpoint")
        results.append(normal_rows(result.collect()))  # means may differ in their last digit
    assert results[0] == results[1] and len(results[0]) > 20
    files = set(list_data_files(spark, f"{work}/state"))
    rows.limit(1).withColumn("event_id", F.lit(-1).cast("long")).write.mode("append").parquet(f"{work}/feed")
    total = follow(spark, f"{work}/feed", f"{work}/state", f"{work}/checkpoint").agg(F.sum("n_events")).first()[0]
    assert total == sum(r[2 if follow is devices.hourly_readings_stream else 3] for r in results[0]) + 1
    assert len({path.split("part=")[1].split("/")[0] for path in set(list_data_files(spark, f"{work}/state")) - files}) == 1
    rows.unpersist()


def test_pairs_of_a_huge_basket(spark):
    at = dt.datetime(2025, 1, 1)
    orders = [(1, list(range(5_000, 0, -1)), at), (2, [3, 1, 3, None], at), (3, None, at), (4, [2], at), (4, [1, 2, -7], at.replace(day=2))]
    orders = spark.createDataFrame([(*o, "paid") for o in orders], "order_id long, product_ids array<long>, updated_at timestamp, status string")
    products = spark.range(1, 5_001).withColumnRenamed("id", "product_id")
    pairs = baskets.products_bought_together(orders, products).cache()
    assert pairs.agg(F.count("*"), F.count_distinct("product_a", "product_b"), F.sum("n_orders")).first()[:] == (12_497_500, 12_497_500, 12_497_502)
    few = {tuple(r) for r in pairs.where("product_b <= 3").collect()}
    pairs.unpersist()
    assert few == {(1, 2, 2, 2 * 4 / (3 * 2)), (1, 3, 2, 2 * 4 / (3 * 2)), (2, 3, 1, 4 / (2 * 2))}


def test_small_blocks_give_all_pairs(spark):
    draw = np.random.default_rng(3)
    held = {k: sorted(set(draw.integers(0, 40, draw.integers(0, 30)).tolist())) for k in range(40)}
    orders = spark.createDataFrame([(k, ids, dt.datetime(2025, 1, 1), "paid") for k, ids in held.items()],
                                   "order_id long, product_ids array<long>, updated_at timestamp, status string")
    pairs = baskets.products_bought_together(orders, spark.range(40).withColumnRenamed("id", "product_id"), block=4).collect()
    expected: dict[tuple, int] = {}
    for ids in held.values():
        for pair in combinations(ids, 2):
            expected[pair] = expected.get(pair, 0) + 1
    assert {(r.product_a, r.product_b): r.n_orders for r in pairs} == expected


def test_property_values_of_any_kind_and_quarantine(spark):
    nested: object = 7
    for _ in range(15):
        nested = [nested]
    good = {1: {"k": 1, "K": "a", "a/b~c": {"x y": [True, None, {"z": 2.5}]}}, 2: {"k": "text \" [{"}, 3: [[], {}, ""], 4: 12, 5: {"k": nested}}
    rows = [(k, "view", json.dumps(v)) for k, v in good.items()]
    bad = ['{"k":1} x', '{"k":1}{"k":2}', '{"k":1,"k":2}', "", "1,2", "1],[2", '1},{"v":2', "{'k':1}", "nul", "NaN"]
    rows += [(100 + k, "error", text) for k, text in enumerate(bad)] + [(200, "view", None)]
    df = spark.createDataFrame(rows, "event_id long, event_type string, props string")
    found = {(r.event_id, r.path): (r.kind, r.text_value, r.number_value, r.boolean_value) for r in events.event_property_values(df).collect()}
    assert found == {
        (1, "/k"): ("number", None, 1, None), (1, "/K"): ("string", "a", None, None), (1, "/a~1b~0c/x y/0"): ("boolean", None, None, True),
        (1, "/a~1b~0c/x y/1"): ("null", None, None, None), (1, "/a~1b~0c/x y/2/z"): ("number", None, 2.5, None),
        (2, "/k"): ("string", 'text " [{', None, None), (3, "/0"): ("array", None, None, None), (3, "/1"): ("object", None, None, None),
        (3, "/2"): ("string", "", None, None), (4, ""): ("number", None, 12, None), (5, "/k" + "/0" * 15): ("number", None, 7, None)}
    assert sorted(r.event_id for r in events.unreadable_events(df).collect()) == [100 + k for k in range(len(bad))]


def test_load_changes_count_repeats_and_nulls(spark):
    schema = "`a.b` int, b string"
    before = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (2, None), (3, "gone"), (None, None)], schema)
    after = spark.createDataFrame([(1, "x"), (2, None), (2, None), (None, None), (4, "new")], schema)
    assert {tuple(r) for r in load_changes(before, after).collect()} == {(1, "x", 2, 1), (3, "gone", 1, 0), (4, "new", 0, 1)}
    assert {tuple(r) for r in load_changes(after, before).collect()} == {(1, "x", 1, 2), (3, "gone", 0, 1), (4, "new", 1, 0)}
    assert load_changes(before, before).count() == 0


def test_expected_mileage_is_the_least_squares_fit(spark, odd):
    table = spark.read.parquet(f"{odd}/cars.parquet")
    rows = table.select("Weight_in_lbs", "Horsepower", F.substring("Year", 1, 4).cast("int"), "Miles_per_Gallon").collect()
    full = np.array([r for r in rows if None not in r], float)
    full = full[~np.isnan(full).any(axis=1)]  # not a number counts as missing
    best = np.linalg.lstsq(np.column_stack([np.ones(len(full)), full[:, :3]]), full[:, 3], rcond=None)[0]
    for r, found in zip(rows, cars.car_mileage_model(table).collect()):
        if None in r[:3]:
            assert found.expected_mpg is None and found.difference is None
        else:
            assert found.expected_mpg == pytest.approx(best @ [1, *r[:3]], rel=1e-6)
    kilograms = table.withColumn("Weight_in_lbs", F.col("Weight_in_lbs") / 2.2)
    assert [r[2] for r in cars.car_mileage_model(kilograms).dropna().collect()] == pytest.approx(
        [r[2] for r in cars.car_mileage_model(table).dropna().collect()])
    same_power = table.withColumn("Horsepower", F.col("Weight_in_lbs") * 3 + 1)
    for few in (same_power, table.limit(0), table.limit(2), table.withColumn("Horsepower", F.lit(90))):
        assert cars.car_mileage_model(few).where("expected_mpg IS NOT NULL").count() == 0
