import datetime as dt
import re

from pyspark.sql import functions as F
from tableworks.functions.strings import (escape_regex, escape_replacement, keyword_pattern,
                                          normal_keywords)


def test_escape_regex_is_literal(spark):
    tricky = "a.b*c+d?(e)[f]{g}|h^i$j\\k-l m"
    pattern = escape_regex(tricky)
    assert re.fullmatch(pattern, tricky)
    row = spark.createDataFrame([(tricky,), ("axb",)], "s string") \
        .select(F.col("s").rlike(pattern).alias("m")).collect()
    assert [r.m for r in row] == [True, False]


def test_keywords_normalised():
    assert normal_keywords(["Ford", "", "FORD", "Vw"]) == ["ford", "vw"]
    assert keyword_pattern(["", ""]) is None


def test_escape_replacement(spark):
    out = spark.createDataFrame([("x",)], "s string") \
        .select(F.regexp_replace("s", "x", escape_replacement("$0\\1")).alias("r")).collect()
    assert out[0].r == "$0\\1"
