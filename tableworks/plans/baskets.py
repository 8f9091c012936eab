"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.plans.orders import latest_orders
from tableworks.session import fresh_folder
from tableworks.tables import read_table

#: Products of a basket that are paired within one row; larger baskets are cut into such blocks.
BLOCK = 128


def _pair_blocks(baskets: DataFrame, block: int) -> DataFrame:
    """``ours`` and ``theirs``: blocks of products whose pairs make up all pairs of every basket.

    A basket of one block stays where it is. Larger ones are dealt out block by block, so
    that a huge basket is shared by many tasks.
    """
    small = baskets.where(F.size("ids") <= block).select(F.col("ids").alias("ours"), F.col("ids").alias("theirs"))
    cuts = F.sequence(F.lit(0), F.floor((F.size("ids") - 1) / block).cast("int"))
    blocks = F.transform(cuts, lambda k: F.slice("ids", k * block + 1, F.lit(block)))
    large = baskets.where(F.size("ids") > block).select(F.posexplode(blocks).alias("at", "ours"), blocks.alias("blocks")).select(
        "ours", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("theirs"))
    # A fixed number of partitions, as their size says nothing about the pairs that they will give.
    partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return small.unionByName(large.repartition(partitions, F.get("ours", F.lit(0)), F.get("theirs", F.lit(0))))


def products_bought_together(orders: DataFrame, products: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of catalog products held by the same orders, and their lift: how much more often
    than chance would have it.

    Each order's latest version counts, whatever its status, and a product once an order.
    """
    path = fresh_folder(orders.sparkSession, "baskets")
    latest_orders(orders.select("order_id", "updated_at", "status", "product_ids")).select(
        F.array_sort(F.array_distinct(F.array_compact("product_ids"))).alias("ids")).write.parquet(path)
    baskets = orders.sparkSession.read.parquet(path)
    total = baskets.count()

    catalog = products.select("product_id").distinct()
    holders = baskets.select(F.explode("ids").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n")).join(catalog, "product_id")
    pairs = _pair_blocks(baskets, block).select(F.explode("ours").alias("product_a"), "theirs").select(
        "product_a", F.explode("theirs").alias("product_b")).where("product_a < product_b")
    counts = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))
    for side in ("a", "b"):
        counts = counts.join(holders.select(F.col("product_id").alias(f"product_{side}"), F.col("n").cast("double").alias(f"n_{side}")), f"product_{side}")
    return counts.select("product_a", "product_b", "n_orders", (F.col("n_orders") * float(total) / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(read_table(spark, folder, "internet_orders"), read_table(spark, folder, "products"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH latest AS (SELECT order_id, product_ids FROM internet_orders
                QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, status DESC) = 1),
items AS (SELECT DISTINCT order_id, product_id FROM (SELECT order_id, unnest(product_ids) AS product_id FROM latest)
          SEMI JOIN products USING (product_id)),
holders AS (SELECT product_id, count(*) AS n FROM items GROUP BY ALL),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, n_orders, n_orders * CAST((SELECT count(*) FROM latest) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs JOIN holders a ON product_a = a.product_id JOIN holders b ON product_b = b.product_id
"""
