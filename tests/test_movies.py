import datetime as dt

import pytest
from pyspark.sql import Row

from tableworks.plans import movies as mv
from tableworks.operators.aggregates import distinct_sketch, merge_sketches, sketch_estimate
from tests.helpers import assert_same_rows

JOBS = [(getattr(mv, name + "_job"), getattr(mv, name.upper() + "_SQL")) for name in [
    "rating_correlation", "movie_counts", "approx_distinct_genres", "rating_min_max",
    "us_gross_total", "critic_rating_spread", "us_gross_spread", "genre_counts",
    "genre_avg_rating", "movie_profit_struct", "movie_release_columns", "movie_total_gross",
    "good_comedies", "good_drama_flag", "blended_rating", "grand_total_revenue",
    "director_ranking", "genre_summary", "release_age", "unparsed_release_dates",
    "release_date_multi_format", "title_words"]]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


MOVIE_COLS = "Title string, Release_Date string, Major_Genre string, IMDB_Rating double, Rotten_Tomatoes_Rating bigint"


def _movies(spark, rows):
    return spark.createDataFrame(rows, MOVIE_COLS)


def test_release_date_rules(spark):
    m = _movies(spark, [(t, t, None, None, None) for t in
                        ["7-Mar-98", "12-Jun-35", "31-Feb-99", " 7-Mar-98", "2-Jan-26", "1-Jan-26", "",
                         None, "2000-02-29", "June 5, 1990", "7-Mar-1998", "TBD"]])
    got = {r.Title: r.Actual_Release for r in mv.release_age(m, as_of="2026-01-01").collect()}
    assert got["7-Mar-98"] == dt.date(1998, 3, 7)
    assert got["12-Jun-35"] == dt.date(1935, 6, 12)
    assert got["2-Jan-26"] == dt.date(1926, 1, 2)
    assert got["1-Jan-26"] == dt.date(2026, 1, 1)
    for bad in ["31-Feb-99", " 7-Mar-98", "", None, "7-Mar-1998", "TBD"]:
        assert got[bad] is None
    multi = {r.Title: r.release_day for r in mv.release_date_multi_format(m, as_of="2026-01-01").collect()}
    assert multi["2000-02-29"] == dt.date(2000, 2, 29)
    assert multi["June 5, 1990"] == dt.date(1990, 6, 5)
    assert multi["TBD"] is None


def test_title_words(spark):
    m = _movies(spark, [(",, Love, me ,", None, None, None, None), ("Lovely", None, None, None, None),
                        (" ,", None, None, None, None), (None, None, None, None, None)])
    got = {r.Title: (r.first_word, r.word_count, r.has_word) for r in mv.title_words(m).collect()}
    assert got[",, Love, me ,"] == ("Love", 2, True)
    assert got["Lovely"] == ("Lovely", 1, False)
    assert got[" ,"] == (None, 0, False)
    assert got[None] == (None, None, None)


def test_correlation_guards(spark):
    const = _movies(spark, [("a", None, None, 5.0, 10), ("b", None, None, 6.0, 10)])
    assert mv.rating_correlation(const).collect() == [Row(corr_ratings=None)]
    one = _movies(spark, [("a", None, None, 5.0, 10)])
    assert mv.rating_correlation(one).collect() == [Row(corr_ratings=None)]
    nulls = _movies(spark, [("a", None, None, 1.0, None), ("b", None, None, 2.0, 20), ("c", None, None, 3.0, 30)])
    zero = mv.rating_correlation(nulls).collect()[0][0]
    pair = mv.rating_correlation(nulls, pairwise=True).collect()[0][0]
    assert pair == pytest.approx(1.0) and zero == pytest.approx(0.98198, abs=1e-4)


def test_drama_flag_three_valued(spark):
    m = _movies(spark, [("a", None, "Drama", 8.0, None), ("b", None, "Drama", None, None),
                        ("c", None, None, 8.0, None), ("d", None, "Comedy", None, None),
                        ("e", None, "Drama", 7.0, None)])
    got = {r.Title: r.good_movie for r in mv.good_drama_flag(m).collect()}
    assert got == {"a": True, "b": None, "c": None, "d": False, "e": False}
    assert sorted(r.Title for r in mv.good_drama_flag(m, keep="true").collect()) == ["a"]
    assert sorted(r.Title for r in mv.good_drama_flag(m, keep="false").collect()) == ["d", "e"]


def test_grand_total_null_rule(spark):
    m = spark.createDataFrame([(1, 2, 3), (10, None, 5)], "US_Gross bigint, Worldwide_Gross bigint, US_DVD_Sales bigint")
    assert mv.grand_total_revenue(m).collect() == [Row(Total_Gross=6)]
    assert mv.grand_total_revenue(m, nulls_as_zero=True).collect() == [Row(Total_Gross=21)]


def test_sketches_merge_like_union(spark, sf001):
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    a, b = movies.where("IMDB_Rating > 6"), movies.where("NOT IMDB_Rating > 6 OR IMDB_Rating IS NULL")
    merged = sketch_estimate(merge_sketches([distinct_sketch(a, "Major_Genre"), distinct_sketch(b, "Major_Genre")]))
    whole = sketch_estimate(distinct_sketch(a.unionByName(b), "Major_Genre"))
    assert merged.collect()[0][0] == whole.collect()[0][0]
    empty = _movies(spark, [("a", None, None, None, None)])
    assert mv.approx_distinct_genres(empty).collect() == [Row(approx_genres=0)]


@pytest.mark.parametrize("as_of,text,want", [
    ("1950-06-01", "7-Mar-98", dt.date(1898, 3, 7)),
    ("1950-06-01", "7-Mar-50", dt.date(1950, 3, 7)),
    ("1950-06-01", "7-Jul-50", dt.date(1850, 7, 7)),
    ("2250-01-01", "7-Mar-98", dt.date(2198, 3, 7)),
    ("2026-01-01", "29-Feb-00", dt.date(2000, 2, 29)),
    ("1999-01-01", "29-Feb-00", None),
    ("1999-01-01", "29-Feb-96", dt.date(1996, 2, 29)),
])
def test_two_digit_year_any_era(spark, as_of, text, want):
    m = _movies(spark, [(text, text, None, None, None)])
    assert mv.release_age(m, as_of=as_of).collect()[0].Actual_Release == want
