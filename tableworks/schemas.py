"""Declared schemas of the catalog files, feeds and tables the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

CAR_SCHEMA = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Miles_per_Gallon", T.DoubleType()),
    T.StructField("Cylinders", T.LongType()),
    T.StructField("Displacement", T.DoubleType()),
    T.StructField("Horsepower", T.LongType()),
    T.StructField("Weight_in_lbs", T.LongType()),
    T.StructField("Acceleration", T.DoubleType()),
    T.StructField("Year", T.StringType()),
    T.StructField("Origin", T.StringType()),
])


def car_schema_with_dated_year() -> T.StructType:
    """The car schema with ``Year`` typed as a date, for readers given a date pattern."""
    return T.StructType([
        T.StructField(f.name, T.DateType() if f.name == "Year" else f.dataType, f.nullable)
        for f in CAR_SCHEMA.fields
    ])


MOVIE_SCHEMA = T.StructType([
    T.StructField("Title", T.StringType()),
    T.StructField("US_Gross", T.LongType()),
    T.StructField("Worldwide_Gross", T.LongType()),
    T.StructField("US_DVD_Sales", T.LongType()),
    T.StructField("Production_Budget", T.LongType()),
    T.StructField("Release_Date", T.StringType()),
    T.StructField("MPAA_Rating", T.StringType()),
    T.StructField("Running_Time_min", T.LongType()),
    T.StructField("Major_Genre", T.StringType()),
    T.StructField("Director", T.StringType()),
    T.StructField("Rotten_Tomatoes_Rating", T.LongType()),
    T.StructField("IMDB_Rating", T.DoubleType()),
    T.StructField("IMDB_Votes", T.LongType()),
])

STOCK_TEXT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

# The device status feed as declared by its producer: both fields "not null", which file
# streams do not enforce, so nulls pass through.
DEVICE_STATUS_SCHEMA = T.StructType([
    T.StructField("device", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
])

# Columns of the managed products table, in declared order.
PRODUCT_TABLE_COLUMNS = [
    ("Productid", "INT"),
    ("ProductName", "STRING"),
    ("Category", "STRING"),
    ("Price", "FLOAT"),
]

PERSON_COLUMNS = [("id", "BIGINT"), ("name", "STRING")]


def ddl(columns: list[tuple[str, str]]) -> str:
    """``name TYPE, ...`` for a column list."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)
