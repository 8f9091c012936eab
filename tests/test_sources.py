from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableworks.operators.latest import latest_per_key
from tableworks.session import fresh_folder
from tableworks.sources.files import (read_csv, read_json, read_json_keep_malformed,
                                      read_json_valid_only, read_with_settings)

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType()),
                       T.StructField("c", T.DoubleType())])

# Made-up JSON lines for the test: good, wrong-typed, cut short, not JSON, blank and tab-only.
LINES = ['{"a":"x","b":1,"c":2.5}', '{"a":"y","b":"nope","c":3.5}', '{"a":"z","b":2,',
         'not json at all', '', '\t', '{"b":5}', '{"a":"w","b":2.7,"c":1}']


def _stage(spark, lines):
    path = fresh_folder(spark, "json-lines")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    return path


def test_keep_malformed_one_row_per_nonblank_line(spark):
    rows = read_json_keep_malformed(spark, _stage(spark, LINES), SCHEMA).collect()
    got = sorted((tuple(r) for r in rows), key=repr)
    want = sorted([("x", 1, 2.5), ("y", None, 3.5), (None, None, None), (None, None, None),
                   (None, 5, None), ("w", None, 1.0)], key=repr)
    assert got == want


def test_valid_only_count_independent_of_projection(spark):
    df = read_json_valid_only(spark, _stage(spark, LINES), SCHEMA)
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted([("x", 1, 2.5), (None, 5, None)], key=repr)
    assert df.select("a").count() == df.count() == df.select(F.lit(1)).count() == 2


def test_settings_map_equals_options(spark):
    path = _stage(spark, ['{"n":1,"x":1.5,"s":"a"}', '{"n":2,"x":2.0,"s":"b"}'])
    by_map = read_with_settings(spark, "json", {"path": path, "mode": "failFast"})
    by_options = read_json(spark, path, mode="FAILFAST")
    assert by_map.columns == ["n", "s", "x"] and by_map.dtypes == by_options.dtypes
    assert sorted(by_map.collect()) == sorted(by_options.collect())


def test_csv_keeps_spaces(spark):
    path = fresh_folder(spark, "csv-spaces")
    spark.createDataFrame([(" pad ", 1.5)], "s string, p double").write.option("header", "true") \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    got = read_csv(spark, path, T.StructType([T.StructField("s", T.StringType()), T.StructField("p", T.DoubleType())]))
    assert got.collect()[0].s == " pad "


def test_latest_per_key_combines_before_shuffle(spark):
    # One hot key holding most rows: the plan must reduce per task before the exchange.
    df = spark.range(10000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"),
                                   F.col("id").alias("t"))
    plan = latest_per_key(df, ["k"], ["t"])._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_max" in plan[exchange:], plan
    assert "Window" not in plan


def test_typed_load_fails_on_bad_type_and_ignores_unknown_fields(spark):
    import pytest
    from tableworks.plans.exports import typed_load_with_copy
    # Made-up car records for the test.
    good = _stage(spark, ['{"Name":"a car","Cylinders":4,"extra":"ignored"}', '{"Name":"b car"}'])
    out = typed_load_with_copy(spark, good, fresh_folder(spark, "typed-copy"))
    assert sorted(r.Name for r in out.collect()) == ["a car", "b car"]
    assert "extra" not in out.columns and out.where("Cylinders = 4").count() == 1
    bad = _stage(spark, ['{"Name":"a car","Cylinders":"four"}'])
    with pytest.raises(Exception):
        typed_load_with_copy(spark, bad, fresh_folder(spark, "typed-copy-bad"))


def test_single_quotes_keep_double_quote(spark):
    from tableworks.schemas import CAR_SCHEMA
    path = _stage(spark, ["{'Name': 'say \"hi\"', 'Cylinders': 4}", '{"Name": "plain", "Cylinders": 6}'])
    rows = read_json(spark, path, CAR_SCHEMA, mode="FAILFAST", allow_single_quotes=True).collect()
    assert sorted((r.Name, r.Cylinders) for r in rows) == [("plain", 6), ('say "hi"', 4)]
