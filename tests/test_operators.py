import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tableworks.operators.aggregates import approx_distinct, correlation
from tableworks.operators.joins import join_array_members, join_tables, join_using
from tableworks.operators.latest import first_per_key, latest_per_key
from tableworks.operators.ordering import preview
from tableworks.operators.setops import union_all
from tableworks.operators.inspect import table_schema
from tableworks.sources.jdbc import jdbc_options, qualified
from tableworks.sources.memory import table_from_rows, table_from_tuples
from tableworks.schemas import CAR_SCHEMA
from tableworks.tables import streamable_path


@pytest.fixture()
def sides(spark):
    left = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, None, "z"), (4, "b", "w"), (4, "b", "w")],
                                 "id bigint, k string, name string")
    right = spark.createDataFrame([("a", "A", 10), ("b", "B", 20), ("c", "C", 30), (None, "N", 40)],
                                  "k string, name string, v int")
    return left, right


@pytest.mark.parametrize("how,count", [("inner", 4), ("left", 5), ("right", 6), ("full", 7),
                                       ("left_semi", 4), ("left_anti", 1)])
def test_join_counts_and_columns(spark, sides, how, count):
    left, right = sides
    out = join_tables(left, right, "k", how=how)
    assert out.count() == count
    if how in ("left_semi", "left_anti"):
        assert out.columns == left.columns
    else:
        assert out.columns == ["id", "k", "name", "k_right", "name_right", "v"]
    plain = left.join(right, left.k == right.k, how)
    assert out.count() == plain.count()


def test_full_join_rows_match_plain_join(spark, sides):
    left, right = sides
    ours = join_tables(left, right, "k", how="full")
    plain = left.join(right.toDF("k_right", "name_right", "v"), F.col("k") == F.col("k_right"), "full")
    assert sorted(ours.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_anti_keeps_null_keys(spark, sides):
    left, right = sides
    got = join_tables(left, right, "k", how="left_anti").collect()
    assert [r.id for r in got] == [3]


def test_join_using_key_first(spark, sides):
    left, right = sides
    out = join_using(left, right.drop("name"), "k")
    assert out.columns == ["k", "id", "name", "v"] and out.count() == 4


def test_array_members(spark):
    orders = spark.createDataFrame([(1, [1, 1, 2]), (2, []), (3, None), (4, [9])], "o bigint, items array<bigint>")
    products = spark.createDataFrame([(1, "p1"), (2, "p2")], "pid bigint, pname string")
    got = sorted((r.o, r.pid) for r in join_array_members(orders, "items", products, "pid").collect())
    assert got == [(1, 1), (1, 2)]
    brute = orders.join(products, F.array_contains("items", F.col("pid")))
    assert brute.count() == len(got)


def test_array_members_plan_has_no_nested_loop(spark):
    orders = spark.createDataFrame([(1, [1, 2])], "o bigint, items array<bigint>")
    products = spark.createDataFrame([(1, "p1")], "pid bigint, pname string")
    plan = join_array_members(orders, "items", products, "pid")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_building_a_join_starts_no_job(spark, sides):
    left, right = sides
    spark.sparkContext.setJobGroup("join-plans", "")
    for how in ("inner", "full", "left_anti"):
        join_tables(left, right, "k", how=how)
    join_using(left, right.drop("name"), "k")
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("join-plans") == []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_latest_and_first_per_key(spark):
    df = spark.createDataFrame([("d", 1, 5, "a"), ("d", 2, 1, "b"), ("d", 2, 3, "c"), ("e", 0, 0, None)],
                               "k string, t int, id int, s string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t", "id"]).collect()) == [("d", 2, 3, "c"), ("e", 0, 0, None)]
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], ["t", "id"]).collect()) == [("d", 1, 5, "a"), ("e", 0, 0, None)]
    assert latest_per_key(df, ["k"], ["t"]).columns == df.columns


def test_union_widens_by_name_and_position(spark):
    a = spark.createDataFrame([(1.5, "x")], "v double, n string")
    b = spark.createDataFrame([("y", 2)], "n string, v bigint")
    by_name = union_all(a, b)
    assert by_name.columns == ["v", "n"] and dict(by_name.dtypes)["v"] == "double"
    assert sorted(tuple(r) for r in by_name.collect()) == [(1.5, "x"), (2.0, "y")]
    c = spark.createDataFrame([(3, "z")], "w bigint, m string")
    assert union_all(a, c, by_position=True).collect()[1] == Row(v=3.0, n="z")


def test_preview_is_deterministic(spark):
    df = spark.createDataFrame([(2, "b"), (1, "z"), (1, "a"), (None, "q")], "k int, s string")
    assert [tuple(r) for r in preview(df.repartition(3), 3, ["k"]).collect()] == [(None, "q"), (1, "a"), (1, "z")]


def test_schema_rows(spark):
    df = spark.createDataFrame([], "a bigint, b date, c string, d int")
    got = [tuple(r) for r in table_schema(df).collect()]
    assert got == [(1, "a", "bigint", True), (2, "b", "date", True), (3, "c", "string", True), (4, "d", "int", True)]


def test_table_from_rows_and_tuples(spark):
    rows = [("chevrolet chevelle malibu", 18.0, 8, 307.0, 130, 3504, 12.0, "1970-01-01", "USA"),
            ("nameless", None, None, None, None, None, None, None, "USA")]
    df = table_from_rows(spark, rows, CAR_SCHEMA)
    assert df.schema == CAR_SCHEMA and df.collect()[1].Miles_per_Gallon is None
    untyped = table_from_rows(spark, rows[:1])
    assert untyped.columns == [f"_{i}" for i in range(1, 10)] and dict(untyped.dtypes)["_3"] == "bigint"
    lit = table_from_tuples(spark, spark.sparkContext.parallelize([(1, "a", None, 1.5), (2, "b", "c", None)]),
                            ["Id", "Name", "Category", "Price"])
    assert lit.dtypes == [("Id", "bigint"), ("Name", "string"), ("Category", "string"), ("Price", "double")]


def test_jdbc_options():
    opts = jdbc_options("jdbc:x", "salaries", user="u", password="p", schema="public",
                        partition_column="emp_no", lower_bound=1, upper_bound=100, num_partitions=8)
    assert opts["dbtable"] == "public.salaries" and opts["numPartitions"] == "8"
    assert qualified("t") == "t"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", partition_column="c")


def test_streamable_path(spark, sf001):
    assert streamable_path(spark, f"{sf001}/cars.parquet").endswith("cars.parque[t]")
    assert streamable_path(spark, sf001) == sf001


PLAN_JOBS = ["best_paying_department_job", "dept_join_full_job", "dept_join_right_job", "never_managers_job"]


@pytest.mark.parametrize("job", PLAN_JOBS)
def test_employee_plans_stay_jvm_side(spark, sf001, job):
    from tableworks.plans import employees
    plan = getattr(employees, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "NestedLoop"):
        assert bad not in plan


def test_department_joins_broadcast_small_side(spark, sf001):
    from tableworks.plans import employees
    plan = employees.dept_join_full_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "FullOuter" not in plan


def test_large_outer_join_avoids_full_outer_merge(spark, sides):
    left, right = sides
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = join_tables(left, right, "k", how="full")
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "FullOuter" not in plan and "LeftOuter" in plan and "LeftAnti" in plan
        plain = left.join(right.toDF("k_right", "name_right", "v"), F.col("k") == F.col("k_right"), "full")
        assert sorted(out.collect(), key=repr) == sorted(plain.collect(), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_union_allows_missing_columns(spark):
    a = spark.createDataFrame([(1.5, "x")], "v double, n string")
    b = spark.createDataFrame([("y",)], "n string")
    got = union_all(a, b, allow_missing=True).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted([(1.5, "x"), (None, "y")], key=repr)


def test_constant_column_has_no_correlation(spark):
    # Seven partitions of one value: their merged deviation is not exactly zero.
    df = spark.range(70).repartition(7).selectExpr("7.3D AS a", "CAST(id AS DOUBLE) AS b")
    assert correlation(df, "a", "b").first()[0] is None


def test_empty_strings_count_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), ("c",), (None,)], "c string")
    assert approx_distinct(df, "c").first()[0] == 4
