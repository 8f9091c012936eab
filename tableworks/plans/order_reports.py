"""Sales by month and category, and how long orders take between statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.plans.orders import latest_orders, utc_month
from tableworks.session import fresh_folder
from tableworks.tables import read_table


def order_sales_report(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per month and category, per month, and in total.

    Each order's latest version counts unless it is cancelled; every basket entry found in
    the catalog is a unit.
    """
    current = latest_orders(orders.select("order_id", "updated_at", "status", "order_time", "product_ids"))
    units = current.where(F.lower("status") != "cancelled").select(
        "order_id", utc_month("order_time").alias("month"), F.explode("product_ids").alias("product_id"))
    sold = units.join(products.select("product_id", "category", F.col("price").cast("double").alias("price")), "product_id")
    totals = sold.rollup("month", "category").agg(
        F.grouping_id().alias("rolled"), F.count_distinct("order_id").alias("n_orders"), F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    level = F.when(F.col("rolled") == 0, "month_category").when(F.col("rolled") == 1, "month").otherwise("total")
    return totals.select(level.alias("level"), "month", "category", "n_orders", "units", "revenue")


#: Lowest bits of a duration in microseconds that each histogram leaves undivided. Each has at most 1,024 bins a pair.
_BIN_BITS = (50, 40, 30, 20, 10, 0)


def _lower_medians(moves: DataFrame) -> DataFrame:
    """``from_status``, ``to_status``, ``n_timed`` and ``middle``, the middle duration of every
    pair of statuses, or the lower of the two middle ones.

    Durations are counted in bins, and the bin with the middle rank is divided again until it
    is a single value, so no task holds the durations of a pair.
    """
    pair = ["from_status", "to_status"]
    running = Window.partitionBy(*pair).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found, above = None, 0
    for bits in _BIN_BITS:
        inside = moves.where("micros IS NOT NULL").withColumn("bin", F.shiftright("micros", bits))
        if found is not None:
            inside = inside.join(found, pair).where(F.shiftright("micros", above) == F.col("middle"))
        counts = inside.groupBy(*pair, "bin").agg(F.count("*").alias("n"))
        if found is None:
            n_timed = F.sum("n").over(Window.partitionBy(*pair))
            counts = counts.withColumn("n_timed", n_timed).withColumn("rank", F.expr("(n_timed + 1) div 2"))
        else:
            counts = counts.join(found.drop("middle"), pair)
        counts = counts.withColumn("up_to", F.sum("n").over(running))
        found = _stored(counts.where("up_to >= rank AND up_to - n < rank").select(
            *pair, "n_timed", (F.col("rank") - F.col("up_to") + F.col("n")).alias("rank"), F.col("bin").alias("middle")), "middle-bins")
        above = bits
    return found.drop("rank")


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def order_stage_times(orders: DataFrame) -> DataFrame:
    """Number of moves and mean and median hours from each status to the next.

    Versions in a row with the same status, case aside, are one stage, which begins with the
    first of them.
    """
    versions = orders.select("order_id", "updated_at", F.lower("status").alias("status")).distinct()
    by_time = Window.partitionBy("order_id").orderBy("updated_at", "status")
    stages = versions.withColumn("before", F.lag("status").over(by_time)).where("before IS NULL OR before <> status")
    moves = stages.withColumn("since", F.lag("updated_at").over(by_time)).where("before IS NOT NULL")
    moves = _stored(moves.select(F.col("before").alias("from_status"), F.col("status").alias("to_status"),
                                 (F.unix_micros("updated_at") - F.unix_micros("since")).alias("micros")), "order-moves")
    hour = F.lit(3.6e9)
    times = moves.join(_lower_medians(moves), ["from_status", "to_status"], "left").groupBy("from_status", "to_status").agg(
        F.count("*").alias("n_moves"), F.avg(F.col("micros") / hour).alias("avg_hours"), F.first("n_timed").alias("n_timed"),
        F.first("middle").alias("middle"), F.count_if(F.col("micros") <= F.col("middle")).alias("up_to"),
        F.min(F.when(F.col("micros") > F.col("middle"), F.col("micros"))).alias("next"))
    # Of an even number, the upper middle one equals the lower one or is the next larger duration.
    upper = F.when(F.expr("up_to > n_timed div 2"), F.col("middle")).otherwise(F.col("next"))
    return times.select("from_status", "to_status", "n_moves", "avg_hours",
                        ((F.col("middle") / hour + upper / hour) / 2).alias("median_hours"))


def order_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_sales_report(read_table(spark, folder, "internet_orders"), read_table(spark, folder, "products"))


def order_stage_times_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_stage_times(read_table(spark, folder, "internet_orders"))


ORDER_SALES_REPORT_SQL = """
WITH latest AS (SELECT * FROM internet_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, status DESC) = 1),
units AS (SELECT order_id, CAST(date_trunc('month', order_time) AS DATE) AS month, unnest(product_ids) AS product_id
          FROM latest WHERE lower(status) <> 'cancelled'),
sold AS (SELECT order_id, month, category, CAST(price AS DOUBLE) AS price FROM units JOIN products USING (product_id))
SELECT CASE WHEN grouping(month) = 1 THEN 'total' WHEN grouping(category) = 1 THEN 'month' ELSE 'month_category' END AS level,
       month, category, count(DISTINCT order_id) AS n_orders, count(*) AS units, coalesce(sum(price), 0) AS revenue
FROM sold GROUP BY ROLLUP (month, category) HAVING count(*) > 0
"""

ORDER_STAGE_TIMES_SQL = """
WITH versions AS (SELECT DISTINCT order_id, updated_at, lower(status) AS status FROM internet_orders),
stages AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, status) AS before FROM versions
           QUALIFY before IS NULL OR before <> status),
moves AS (SELECT *, lag(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at, status) AS since FROM stages)
SELECT before AS from_status, status AS to_status, count(*) AS n_moves,
       avg(epoch_us(updated_at - since) / 3.6e9) AS avg_hours, median(epoch_us(updated_at - since) / 3.6e9) AS median_hours
FROM moves WHERE before IS NOT NULL GROUP BY ALL
"""
