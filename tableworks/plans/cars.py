"""Car catalog reports: filters by origin and power, keyword search, unit conversion,
name case forms, regular-expression rewrite and column reshaping."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.strings import (capitalise_words, contains_any_keyword, first_match,
                                          matches_any_keyword, replace_matches)
from tableworks.tables import read_table

# Make keywords searched for in car names by default.
MAKE_KEYWORDS = ["Volkswagen", "Mercedes-Benz", "Ford"]
REWRITE_PATTERN = "volkswagen|vw"
REWRITE_TEXT = "People's car"
POUNDS_PER_KG = 2.2


def powerful_cars(cars: DataFrame, origin: str = "USA", min_hp: int = 150) -> DataFrame:
    """Cars of exactly ``origin`` with more than ``min_hp`` horsepower."""
    return cars.where((F.col("Origin") == origin) & (F.col("Horsepower") > min_hp))


def cars_by_keyword_regex(cars: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Names containing any lower-cased keyword, through one regular expression."""
    kws = MAKE_KEYWORDS if keywords is None else keywords
    return cars.where(matches_any_keyword(F.col("Name"), kws)).select("Name")


def cars_by_keyword_contains(cars: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """The same search by substring tests, keeping all columns."""
    kws = MAKE_KEYWORDS if keywords is None else keywords
    return cars.where(contains_any_keyword(F.col("Name"), kws))


def car_weight_kg(cars: DataFrame) -> DataFrame:
    return cars.select("Name", "Weight_in_lbs",
                       (F.col("Weight_in_lbs").cast("double") / F.lit(POUNDS_PER_KG)).alias("Weight_in_kg"))


def cars_not_from(cars: DataFrame, origin: str = "USA") -> DataFrame:
    """Cars whose origin differs from ``origin`` exactly; a null origin is dropped."""
    return cars.where(F.col("Origin") != origin)


def car_origins(cars: DataFrame) -> DataFrame:
    return cars.select("Origin").distinct()


def car_name_case_forms(cars: DataFrame) -> DataFrame:
    name = F.col("Name")
    return cars.select("Name", capitalise_words(name).alias("Name_Capitalised"),
                       F.lower(name).alias("Name_Lower"), F.upper(name).alias("Name_Upper"))


def car_regex_rewrite(cars: DataFrame, pattern: str = REWRITE_PATTERN,
                      replacement: str = REWRITE_TEXT) -> DataFrame:
    """Names matching ``pattern``: the first match, and every match replaced."""
    name = F.col("Name")
    return cars.where(name.rlike(pattern)).select(
        "Name", first_match(name, pattern).alias("regex_extract"),
        replace_matches(name, pattern, replacement).alias("regex_replace"))


def car_columns_reshape(cars: DataFrame) -> DataFrame:
    return cars.drop("Cylinders", "Displacement").withColumnRenamed("Weight_in_lbs", "Weight_in_pounds")


def car_names_by_sql(spark: SparkSession, cars: DataFrame, origin: str = "USA",
                     view: str = "cars") -> DataFrame:
    """Car names of one origin through a session SQL view; the filter runs on a column
    the projection drops, which Spark resolves below the projection."""
    cars.createOrReplaceTempView(view)
    return spark.sql(f"SELECT Name FROM {view} WHERE Origin = :origin", args={"origin": origin})


def _cars(spark, folder):
    return read_table(spark, folder, "cars")


#: Below this, the smallest eigenvalue of the predictors' correlations means that one follows from the others.
_DEPENDENT = 1e-10


def car_mileage_model(cars: DataFrame) -> DataFrame:
    """The mileage that each car's weight, power and year lead one to expect, by least squares.

    One aggregate over all complete rows gives the means and covariances; only the system of
    three unknowns made from them is solved outside of Spark. Without a single best solution
    nothing is expected of any car.
    """
    year = F.when(F.col("Year").rlike("^[0-9]{4}"), F.substring("Year", 1, 4).cast("double"))
    values = {"weight": F.col("Weight_in_lbs").cast("double"), "power": F.col("Horsepower").cast("double"), "year": year,
              "mileage": F.col("Miles_per_Gallon")}
    complete = cars.select(*(value.alias(name) for name, value in values.items())).dropna()
    names, pairs = list(values), list(combinations_with_replacement(range(len(values)), 2))
    sums = complete.agg(*(F.avg(name) for name in names), *(F.covar_pop(names[a], names[b]) for a, b in pairs)).first()

    expected = F.lit(None).cast("double")
    if sums[0] is not None:
        means, spread = sums[:len(names)], np.zeros((len(names), len(names)))
        for (a, b), covariance in zip(pairs, sums[len(names):]):
            spread[a, b] = spread[b, a] = covariance
        scale = np.sqrt(np.diag(spread))[:-1]
        if scale.all():
            alike = spread[:-1, :-1] / np.outer(scale, scale)
            if np.linalg.eigvalsh(alike)[0] > _DEPENDENT:
                slopes = np.linalg.solve(alike, spread[:-1, -1] / scale) / scale
                expected = F.lit(means[-1])
                for name, mean, slope in zip(names, means, slopes.tolist()):
                    expected = expected + (values[name] - mean) * slope
    return cars.select("Name", "Miles_per_Gallon", expected.alias("expected_mpg"), (F.col("Miles_per_Gallon") - expected).alias("difference"))


def car_mileage_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_mileage_model(read_table(spark, folder, "cars"))


def powerful_us_cars_job(spark: SparkSession, folder: str) -> DataFrame:
    return powerful_cars(_cars(spark, folder))


def car_keyword_regex_job(spark: SparkSession, folder: str) -> DataFrame:
    return cars_by_keyword_regex(_cars(spark, folder))


def car_keyword_contains_job(spark: SparkSession, folder: str) -> DataFrame:
    return cars_by_keyword_contains(_cars(spark, folder))


def car_weight_kg_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_weight_kg(_cars(spark, folder))


def non_us_cars_job(spark: SparkSession, folder: str) -> DataFrame:
    return cars_not_from(_cars(spark, folder))


def car_origins_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_origins(_cars(spark, folder))


def car_name_case_forms_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_name_case_forms(_cars(spark, folder))


def car_regex_rewrite_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_regex_rewrite(_cars(spark, folder))


def car_columns_reshape_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_columns_reshape(_cars(spark, folder))


def us_car_names_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    return car_names_by_sql(spark, _cars(spark, folder))


POWERFUL_US_CARS_SQL = "SELECT * FROM cars WHERE Origin = 'USA' AND Horsepower > 150"

_KEYWORD_TEST = ("contains(Name, 'volkswagen') OR contains(Name, 'mercedes-benz') "
                 "OR contains(Name, 'ford')")

CAR_KEYWORD_REGEX_SQL = f"SELECT Name FROM cars WHERE {_KEYWORD_TEST}"

CAR_KEYWORD_CONTAINS_SQL = f"SELECT * FROM cars WHERE {_KEYWORD_TEST}"

CAR_WEIGHT_KG_SQL = "SELECT Name, Weight_in_lbs, CAST(Weight_in_lbs AS DOUBLE) / 2.2 AS Weight_in_kg FROM cars"

NON_US_CARS_SQL = "SELECT * FROM cars WHERE Origin <> 'USA'"

CAR_ORIGINS_SQL = "SELECT DISTINCT Origin FROM cars"

CAR_NAME_CASE_FORMS_SQL = """
SELECT Name,
       array_to_string(list_transform(string_split(Name, ' '),
                                      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS Name_Capitalised,
       lower(Name) AS Name_Lower, upper(Name) AS Name_Upper
FROM cars
"""

CAR_REGEX_REWRITE_SQL = """
SELECT Name, regexp_extract(Name, 'volkswagen|vw', 0) AS regex_extract,
       regexp_replace(Name, 'volkswagen|vw', 'People''s car', 'g') AS regex_replace
FROM cars WHERE regexp_matches(Name, 'volkswagen|vw')
"""

CAR_COLUMNS_RESHAPE_SQL = """
SELECT Name, Miles_per_Gallon, Horsepower, Weight_in_lbs AS Weight_in_pounds, Acceleration, Year, Origin FROM cars
"""

US_CAR_NAMES_SQL_SQL = "SELECT Name FROM cars WHERE Origin = 'USA'"
