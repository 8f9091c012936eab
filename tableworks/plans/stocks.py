"""Monthly stock prices: typed dates from the month-name text, and a per-symbol summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.functions.dates import STOCK_DATE_FORMAT, parse_date
from tableworks.tables import read_table


def with_actual_date(stocks: DataFrame, fmt: str = STOCK_DATE_FORMAT) -> DataFrame:
    """Adds ``actual_date``: ``date`` read as ``MMM d yyyy``; other forms give null."""
    return stocks.withColumn("actual_date", parse_date(F.col("date"), fmt))


def stock_symbol_summary(stocks: DataFrame) -> DataFrame:
    """Per symbol over rows with a parsed date and a price, exact repeats counted once:
    months priced, lowest, highest and mean price, first and last month."""
    kept = (with_actual_date(stocks.select("symbol", "date", "price"))
            .where(F.col("actual_date").isNotNull() & F.col("price").isNotNull())
            .distinct())
    return kept.groupBy("symbol").agg(
        F.count_distinct("actual_date").alias("n_months"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.min("actual_date").alias("first_date"), F.max("actual_date").alias("last_date"))


def stock_symbol_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return stock_symbol_summary(read_table(spark, folder, "stocks"))


def stock_returns(stocks: DataFrame) -> DataFrame:
    """Per symbol and date: the return since the date before, and the fall from the highest
    price so far. Rows without a readable date or a price don't count; of several prices on
    one date the smallest does. Each symbol's history is one window."""
    dated = with_actual_date(stocks.select("symbol", "date", "price")).select(
        "symbol", F.coalesce("actual_date", F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                                                   F.expr("try_cast(date AS DATE)"))).alias("actual_date"), "price")
    prices = dated.where("actual_date IS NOT NULL AND price IS NOT NULL").groupBy("symbol", "actual_date").agg(
        F.min("price").alias("price"))
    history = Window.partitionBy("symbol").orderBy("actual_date")
    return prices.select("symbol", "actual_date", "price",
                         (F.try_divide("price", F.lag("price").over(history)) - 1).alias("monthly_return"),
                         (F.try_divide("price", F.max("price").over(history)) - 1).alias("drawdown"))


def stock_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    return stock_returns(read_table(spark, folder, "stocks"))


# "MMM d yyyy" read by hand: English month abbreviation, day of one or two digits, year.
STOCK_DATE_SQL_EXPR = """CASE WHEN regexp_full_match(date, '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}') THEN
  try(make_date(CAST(split_part(date, ' ', 3) AS INTEGER),
    list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                  lower(split_part(date, ' ', 1))),
    CAST(split_part(date, ' ', 2) AS INTEGER))) END"""

STOCK_SYMBOL_SUMMARY_SQL = f"""
WITH kept AS (
  SELECT DISTINCT symbol, date, price, {STOCK_DATE_SQL_EXPR} AS actual_date FROM stocks)
SELECT symbol, count(DISTINCT actual_date) AS n_months, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, min(actual_date) AS first_date, max(actual_date) AS last_date
FROM kept WHERE actual_date IS NOT NULL AND price IS NOT NULL GROUP BY symbol
"""

STOCK_RETURNS_SQL = f"""
WITH dated AS (
  SELECT symbol, price, coalesce({STOCK_DATE_SQL_EXPR},
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(date AS DATE) END) AS actual_date
  FROM stocks),
prices AS (SELECT symbol, actual_date, min(price) AS price FROM dated
           WHERE actual_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT symbol, actual_date, price,
       price / nullif(lag(price) OVER w, 0) - 1 AS monthly_return, price / nullif(max(price) OVER w, 0) - 1 AS drawdown
FROM prices WINDOW w AS (PARTITION BY symbol ORDER BY actual_date)
"""
