"""Movie catalog reports: counts, revenue, ratings, genres, directors, release dates and
title words.

Every grouped report is a plain ``groupBy``: Spark aggregates each task's rows before the
shuffle, so a director or genre holding a large share of the catalog costs one partial row
per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.dates import (MOVIE_DATE_FORMAT, RELEASE_DATE_FORMATS, age_in_years,
                                        as_of_column, parse_first_format, parse_two_digit_year)
from tableworks.functions.strings import words
from tableworks.operators.aggregates import approx_distinct, correlation, mean_and_spread
from tableworks.tables import read_table

RELEASE_AS_OF = dt.date(2026, 1, 1)


def rating_correlation(movies: DataFrame, pairwise: bool = False) -> DataFrame:
    """Pearson correlation of the 100-point and 10-point ratings; a null counts as 0
    unless ``pairwise``, which keeps only rows with both ratings."""
    return correlation(movies, "Rotten_Tomatoes_Rating", "IMDB_Rating",
                       nulls_as_zero=not pairwise, name="corr_ratings")


def movie_counts(movies: DataFrame) -> DataFrame:
    """Rows, rows with a genre, distinct genres and distinct directors, in one pass."""
    return movies.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("Major_Genre").alias("n_with_genre"),
        F.count_distinct("Major_Genre").alias("n_genres"),
        F.count_distinct("Director").alias("n_directors"),
    )


def approx_distinct_genres(movies: DataFrame) -> DataFrame:
    """Estimated distinct genre count from a mergeable sketch, no exact distinct pass."""
    return approx_distinct(movies, "Major_Genre", "approx_genres")


def rating_min_max(movies: DataFrame) -> DataFrame:
    return movies.agg(F.min("IMDB_Rating").alias("min_rating"), F.max("IMDB_Rating").alias("max_rating"))


def us_gross_total(movies: DataFrame) -> DataFrame:
    return movies.agg(F.sum("US_Gross").alias("sum_us_gross"))


def critic_rating_spread(movies: DataFrame) -> DataFrame:
    return mean_and_spread(movies, "Rotten_Tomatoes_Rating", "mean_rt", "stddev_rt")


def us_gross_spread(movies: DataFrame) -> DataFrame:
    return mean_and_spread(movies, "US_Gross", "mean_us_gross", "stddev_us_gross")


def genre_counts(movies: DataFrame) -> DataFrame:
    """Rows per exact genre value; null is a group of its own."""
    return movies.groupBy("Major_Genre").count()


def genre_avg_rating(movies: DataFrame) -> DataFrame:
    return movies.groupBy("Major_Genre").agg(F.avg("IMDB_Rating").alias("avg_imdb_rating"))


def movie_profit_struct(movies: DataFrame) -> DataFrame:
    """US and worldwide gross packed into one struct per movie, and one field read back."""
    packed = movies.select("Title", F.struct("US_Gross", "Worldwide_Gross").alias("Profit"))
    return packed.select("Title", "Profit", F.col("Profit").getField("US_Gross").alias("US_Profit"))


def movie_release_columns(movies: DataFrame, marker: int = 47) -> DataFrame:
    return movies.select("Title", "Release_Date", "Major_Genre", "IMDB_Rating",
                         F.lit(marker).cast("int").alias("plain_value"))


def movie_total_gross(movies: DataFrame) -> DataFrame:
    """US plus worldwide gross per movie; DVD sales are shown but not added."""
    return movies.select("Title", "US_Gross", "Worldwide_Gross", "US_DVD_Sales",
                         (F.col("US_Gross") + F.col("Worldwide_Gross")).alias("Total_Gross"))


def good_comedies(movies: DataFrame, genre: str = "Comedy", threshold: float = 6) -> DataFrame:
    return (movies.where((F.col("Major_Genre") == genre) & (F.col("IMDB_Rating") > threshold))
            .select("Title", "IMDB_Rating"))


def good_drama_flag(movies: DataFrame, keep: str = "all", genre: str = "Drama",
                    threshold: float = 7.0) -> DataFrame:
    """``good_movie`` = genre matches and rating above threshold, in three-valued logic.
    ``keep`` is ``all``, ``true`` (flag true only) or ``false`` (flag false only)."""
    flagged = movies.select(
        "Title", ((F.col("Major_Genre") == genre) & (F.col("IMDB_Rating") > threshold)).alias("good_movie"))
    if keep == "true":
        return flagged.where(F.col("good_movie"))
    if keep == "false":
        return flagged.where(~F.col("good_movie"))
    if keep != "all":
        raise ValueError("keep must be 'all', 'true' or 'false'")
    return flagged


def blended_rating(movies: DataFrame) -> DataFrame:
    """Mean of the 100-point rating (scaled to 10) and the 10-point rating."""
    return movies.select("Title", ((F.col("Rotten_Tomatoes_Rating") / 10 + F.col("IMDB_Rating")) / 2)
                         .cast("double").alias("rating"))


def grand_total_revenue(movies: DataFrame, nulls_as_zero: bool = False) -> DataFrame:
    """Sum over all movies of US gross + worldwide gross + DVD sales. A row with any part
    null adds nothing, unless ``nulls_as_zero``."""
    parts = [F.col(c) for c in ("US_Gross", "Worldwide_Gross", "US_DVD_Sales")]
    if nulls_as_zero:
        parts = [F.coalesce(p, F.lit(0)) for p in parts]
    return movies.agg(F.sum(parts[0] + parts[1] + parts[2]).alias("Total_Gross"))


def director_ranking(movies: DataFrame) -> DataFrame:
    """Per director: mean rating, total and mean US gross; best rated first."""
    return (movies.groupBy("Director").agg(
                F.avg("IMDB_Rating").alias("Avg_Rating"),
                F.sum("US_Gross").alias("Total_US_Gross"),
                F.avg("US_Gross").alias("Avg_US_Gross"))
            .orderBy(F.col("Avg_Rating").desc_nulls_last(), F.col("Director").asc_nulls_first()))


def genre_summary(movies: DataFrame) -> DataFrame:
    """Per genre: number of movies and mean rating, lowest mean first (nulls first)."""
    return (movies.groupBy("Major_Genre").agg(
                F.count(F.lit(1)).alias("N_Movies"), F.avg("IMDB_Rating").alias("Avg_Rating"))
            .orderBy(F.col("Avg_Rating").asc_nulls_first(), F.col("Major_Genre").asc_nulls_first()))


def release_age(movies: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Release date read as ``d-MMM-yy`` (two-digit years take the century that is no
    later than ``as_of``) and the age in years (days / 365) at ``as_of``."""
    ref = as_of_column(as_of)
    parsed = movies.select("Title", parse_two_digit_year(F.col("Release_Date"), MOVIE_DATE_FORMAT, ref)
                           .alias("Actual_Release"))
    return parsed.withColumn("Movie_Age", age_in_years(F.col("Actual_Release"), ref))


def unparsed_release_dates(movies: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Movies whose release text does not parse in the catalog's main form."""
    ref = as_of_column(as_of)
    parsed = parse_two_digit_year(F.col("Release_Date"), MOVIE_DATE_FORMAT, ref)
    return movies.where(parsed.isNull()).select("Title", "Release_Date")


def release_date_multi_format(movies: DataFrame, as_of: dt.date | str | None = None,
                              formats: list[str] | None = None) -> DataFrame:
    """Release dates written in several forms; the first format matching the whole text
    wins, computed in one expression over one read of the input."""
    ref = as_of_column(as_of)
    day = parse_first_format(F.col("Release_Date"), formats or RELEASE_DATE_FORMATS, ref)
    return movies.select("Title", "Release_Date", day.alias("release_day"))


def title_words(movies: DataFrame, word: str = "Love") -> DataFrame:
    """First word, word count and whether ``word`` occurs exactly, per title. Words are
    maximal runs of characters other than space and comma."""
    title = F.col("Title")
    ws = words(title)
    missing = title.isNull()
    return movies.select(
        "Title",
        F.when(~missing, F.get(ws, 0)).alias("first_word"),
        F.when(~missing, F.size(ws)).alias("word_count"),
        F.when(~missing, F.array_contains(ws, word)).alias("has_word"),
    )


# ---- jobs over a data folder -------------------------------------------------------------

def _movies(spark, folder):
    return read_table(spark, folder, "movies")


def rating_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_correlation(_movies(spark, folder))


def movie_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_counts(_movies(spark, folder))


def approx_distinct_genres_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_genres(_movies(spark, folder))


def rating_min_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_min_max(_movies(spark, folder))


def us_gross_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return us_gross_total(_movies(spark, folder))


def critic_rating_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return critic_rating_spread(_movies(spark, folder))


def us_gross_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    return us_gross_spread(_movies(spark, folder))


def genre_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_counts(_movies(spark, folder))


def genre_avg_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_avg_rating(_movies(spark, folder))


def movie_profit_struct_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_profit_struct(_movies(spark, folder))


def movie_release_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_release_columns(_movies(spark, folder))


def movie_total_gross_job(spark: SparkSession, folder: str) -> DataFrame:
    return movie_total_gross(_movies(spark, folder))


def good_comedies_job(spark: SparkSession, folder: str) -> DataFrame:
    return good_comedies(_movies(spark, folder))


def good_drama_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    return good_drama_flag(_movies(spark, folder))


def blended_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    return blended_rating(_movies(spark, folder))


def grand_total_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    return grand_total_revenue(_movies(spark, folder))


def director_ranking_job(spark: SparkSession, folder: str) -> DataFrame:
    return director_ranking(_movies(spark, folder))


def genre_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return genre_summary(_movies(spark, folder))


def release_age_job(spark: SparkSession, folder: str) -> DataFrame:
    return release_age(_movies(spark, folder), as_of=RELEASE_AS_OF)


def unparsed_release_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return unparsed_release_dates(_movies(spark, folder), as_of=RELEASE_AS_OF)


def release_date_multi_format_job(spark: SparkSession, folder: str) -> DataFrame:
    return release_date_multi_format(_movies(spark, folder), as_of=RELEASE_AS_OF)


def title_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return title_words(_movies(spark, folder))


# ---- expected results as SQL over the same tables ------------------------------------------

RATING_CORRELATION_SQL = """
SELECT CASE WHEN stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
       ELSE greatest(-1.0, least(1.0, covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)))) END AS corr_ratings
FROM (SELECT CAST(coalesce(Rotten_Tomatoes_Rating, 0) AS DOUBLE) AS x,
             coalesce(IMDB_Rating, 0.0) AS y FROM movies)
"""

MOVIE_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(Major_Genre) AS n_with_genre,
       count(DISTINCT Major_Genre) AS n_genres, count(DISTINCT Director) AS n_directors
FROM movies
"""

APPROX_DISTINCT_GENRES_SQL = "SELECT count(DISTINCT Major_Genre) AS approx_genres FROM movies"

RATING_MIN_MAX_SQL = "SELECT min(IMDB_Rating) AS min_rating, max(IMDB_Rating) AS max_rating FROM movies"

US_GROSS_TOTAL_SQL = "SELECT CAST(sum(US_Gross) AS BIGINT) AS sum_us_gross FROM movies"

CRITIC_RATING_SPREAD_SQL = """
SELECT avg(Rotten_Tomatoes_Rating) AS mean_rt, stddev_samp(Rotten_Tomatoes_Rating) AS stddev_rt FROM movies
"""

US_GROSS_SPREAD_SQL = """
SELECT avg(US_Gross) AS mean_us_gross, stddev_samp(US_Gross) AS stddev_us_gross FROM movies
"""

GENRE_COUNTS_SQL = 'SELECT Major_Genre, count(*) AS "count" FROM movies GROUP BY Major_Genre'

GENRE_AVG_RATING_SQL = """
SELECT Major_Genre, avg(IMDB_Rating) AS avg_imdb_rating FROM movies GROUP BY Major_Genre
"""

MOVIE_PROFIT_STRUCT_SQL = """
SELECT Title, struct_pack(US_Gross := US_Gross, Worldwide_Gross := Worldwide_Gross) AS Profit,
       US_Gross AS US_Profit
FROM movies
"""

MOVIE_RELEASE_COLUMNS_SQL = """
SELECT Title, Release_Date, Major_Genre, IMDB_Rating, CAST(47 AS INTEGER) AS plain_value FROM movies
"""

MOVIE_TOTAL_GROSS_SQL = """
SELECT Title, US_Gross, Worldwide_Gross, US_DVD_Sales, US_Gross + Worldwide_Gross AS Total_Gross FROM movies
"""

GOOD_COMEDIES_SQL = """
SELECT Title, IMDB_Rating FROM movies WHERE Major_Genre = 'Comedy' AND IMDB_Rating > 6
"""

GOOD_DRAMA_FLAG_SQL = """
SELECT Title, (Major_Genre = 'Drama' AND IMDB_Rating > 7.0) AS good_movie FROM movies
"""

BLENDED_RATING_SQL = """
SELECT Title, (Rotten_Tomatoes_Rating / 10 + IMDB_Rating) / 2 AS rating FROM movies
"""

GRAND_TOTAL_REVENUE_SQL = """
SELECT CAST(sum(US_Gross + Worldwide_Gross + US_DVD_Sales) AS BIGINT) AS Total_Gross FROM movies
"""

DIRECTOR_RANKING_SQL = """
SELECT Director, avg(IMDB_Rating) AS Avg_Rating, CAST(sum(US_Gross) AS BIGINT) AS Total_US_Gross,
       avg(US_Gross) AS Avg_US_Gross
FROM movies GROUP BY Director
ORDER BY Avg_Rating DESC NULLS LAST, Director ASC NULLS FIRST
"""

GENRE_SUMMARY_SQL = """
SELECT Major_Genre, count(*) AS N_Movies, avg(IMDB_Rating) AS Avg_Rating
FROM movies GROUP BY Major_Genre
ORDER BY Avg_Rating ASC NULLS FIRST, Major_Genre ASC NULLS FIRST
"""

# d-MMM-yy read by hand: day, English month abbreviation (any case), two-digit year placed
# in 20yy, moved back a century when that is later than 2026-01-01.
_TWO_DIGIT_YEAR_CTE = """
WITH parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(Release_Date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') THEN
      try(make_date(2000 + CAST(split_part(Release_Date, '-', 3) AS INTEGER),
        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                      lower(split_part(Release_Date, '-', 2))),
        CAST(split_part(Release_Date, '-', 1) AS INTEGER)))
    END AS d20
  FROM movies),
parsed AS (
  SELECT *, CASE WHEN d20 > DATE '2026-01-01' THEN CAST(d20 - INTERVAL 100 YEAR AS DATE) ELSE d20 END AS d_short
  FROM parts)
"""

RELEASE_AGE_SQL = _TWO_DIGIT_YEAR_CTE + """
SELECT Title, d_short AS Actual_Release,
       CAST(date_diff('day', d_short, DATE '2026-01-01') AS DOUBLE) / 365 AS Movie_Age
FROM parsed
"""

UNPARSED_RELEASE_DATES_SQL = _TWO_DIGIT_YEAR_CTE + """
SELECT Title, Release_Date FROM parsed WHERE d_short IS NULL
"""

RELEASE_DATE_MULTI_FORMAT_SQL = _TWO_DIGIT_YEAR_CTE + """
SELECT Title, Release_Date, coalesce(
  d_short,
  CASE WHEN regexp_full_match(Release_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(Release_Date, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(Release_Date, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}') THEN
    try(make_date(CAST(split_part(Release_Date, ', ', 2) AS INTEGER),
      list_position(['january','february','march','april','may','june','july','august',
                     'september','october','november','december'],
                    lower(split_part(Release_Date, ' ', 1))),
      CAST(split_part(split_part(Release_Date, ' ', 2), ',', 1) AS INTEGER)))
  END) AS release_day
FROM parsed
"""

TITLE_WORDS_SQL = """
SELECT Title, w[1] AS first_word, CAST(len(w) AS INTEGER) AS word_count, list_contains(w, 'Love') AS has_word
FROM (SELECT Title, regexp_extract_all(Title, '[^ ,]+') AS w FROM movies)
"""
