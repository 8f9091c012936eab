"""Internet order reports over the order change feed and the product catalog.

Baskets are arrays of product ids. Matching them to products explodes the distinct ids of
each basket and equi-joins, instead of testing ``array_contains`` for every (order,
product) pair. Best-selling products occur in baskets throughout; their counts are
aggregated map-side, and the distinct-order count groups on (product, order) first, so a
hot product never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators.joins import join_array_members, join_tables
from tableworks.operators.latest import latest_per_key
from tableworks.session import fresh_folder
from tableworks.streaming.state import read_state_or_empty, upsert_stream
from tableworks.tables import read_table, streamable_path

# A version is later when updated_at is; equal times fall to the greater status string.
VERSION_ORDER = ["updated_at", "status"]


def order_basket_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (order version, catalog product in its basket); a product listed twice
    in a basket gives one row, ids missing from the catalog give none."""
    paired = join_array_members(orders.select("order_id", "updated_at", "status", "product_ids"),
                                "product_ids", products.select("product_id", "product_name", "price"),
                                "product_id")
    return paired.select("order_id", "updated_at", "status", "product_id", "product_name", "price")


def latest_orders(orders: DataFrame) -> DataFrame:
    """The current version of each order: greatest updated_at, then greatest status."""
    return latest_per_key(orders, ["order_id"], VERSION_ORDER)


def product_order_reach(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog product, over each order's current version: the number of orders whose
    basket holds it and the number of units (repeats in a basket count)."""
    orders = orders.select("order_id", "updated_at", "status", "product_ids")
    items = latest_orders(orders).select("order_id", F.explode("product_ids").alias("product_id"))
    counts = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("n_orders"), F.count(F.lit(1)).alias("units"))
    # The counts hold at most one row per basket id; adaptive execution sees that size at
    # run time and broadcasts them, so the basket aggregation runs once.
    reach = join_tables(products.select("product_id", "product_name"), counts, "product_id",
                        how="left")
    return reach.select("product_id", "product_name",
                        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
                        F.coalesce("units", F.lit(0)).alias("units"))


def utc_month(time: str) -> Column:
    """The first day of a time's month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int")), "month")


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month ordered again in the months after, and their share.

    An order counts once, at the time that its latest version gives, for the customer of the
    latest version that names one. A customer's orders are reduced to months before they
    are put together, so one with very many costs no more than others.
    """
    version = F.struct("updated_at", "status")
    placed = orders.groupBy("order_id").agg(
        F.max_by("order_time", version).alias("order_time"),
        F.max_by("customer_id", F.when(F.col("customer_id").isNotNull(), version)).alias("customer_id")).where("customer_id IS NOT NULL")
    months = placed.select("customer_id", utc_month("order_time").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.count("*").alias("n_customers"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("retention", F.col("n_customers") / everyone)


def order_latest_version_stream(spark: SparkSession, feed_path: str, state: str, checkpoint: str) -> DataFrame:
    """Streams the change feed at ``feed_path`` and upserts each new version into the
    current-state table at ``state``; returns that table."""
    schema = spark.read.parquet(feed_path).schema
    stream = spark.readStream.schema(schema).parquet(streamable_path(spark, feed_path))
    upsert_stream(stream, state, checkpoint, ["order_id"], VERSION_ORDER, latest=True)
    return read_state_or_empty(spark, state, schema)


def order_basket_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_basket_products(read_table(spark, folder, "internet_orders"), read_table(spark, folder, "products"))


def product_order_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    return product_order_reach(read_table(spark, folder, "internet_orders"), read_table(spark, folder, "products"))


def customer_cohorts_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_cohorts(read_table(spark, folder, "internet_orders"))


def order_latest_version_job(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "order-state")
    return order_latest_version_stream(spark, f"{folder.rstrip('/')}/internet_orders.parquet",
                                       f"{work}/state", f"{work}/checkpoint")


ORDER_BASKET_PRODUCTS_SQL = """
SELECT o.order_id, o.updated_at, o.status, p.product_id, p.product_name, p.price
FROM internet_orders o JOIN products p ON list_contains(o.product_ids, p.product_id)
"""

_LATEST_ORDERS_CTE = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, status DESC) AS rn
    FROM internet_orders) WHERE rn = 1)
"""

ORDER_LATEST_VERSION_SQL = _LATEST_ORDERS_CTE + "SELECT * FROM latest"

PRODUCT_ORDER_REACH_SQL = _LATEST_ORDERS_CTE + """,
items AS (SELECT order_id, unnest(product_ids) AS product_id FROM latest)
SELECT p.product_id, p.product_name, count(DISTINCT i.order_id) AS n_orders, count(i.order_id) AS units
FROM products p LEFT JOIN items i ON i.product_id = p.product_id
GROUP BY p.product_id, p.product_name
"""

CUSTOMER_COHORTS_SQL = """
WITH placed AS (SELECT order_id, arg_max(order_time, (updated_at, status)) AS order_time,
                       arg_max(customer_id, (updated_at, status)) FILTER (customer_id IS NOT NULL) AS customer_id
                FROM internet_orders GROUP BY order_id),
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS month FROM placed WHERE customer_id IS NOT NULL),
firsts AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM firsts GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(*) AS n_customers,
       count(*) / any_value(size) AS retention
FROM firsts JOIN sizes USING (cohort_month) GROUP BY ALL
"""
