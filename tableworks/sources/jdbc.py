"""Relational databases over JDBC: partitioned reads, create-and-fill writes, and the
transfer of a list of database tables into the session catalog.

Connection details are always arguments. A read of a large table should name a numeric
``partition_column`` with bounds so that Spark opens ``num_partitions`` connections in
parallel instead of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(table: str, schema: str | None = None) -> str:
    """``schema.table`` when a schema prefix is given, else ``table``."""
    return f"{schema}.{table}" if schema else table


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, schema: str | None = None,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None,
                 fetch_size: int | None = 10000, push_down_predicate: bool = True,
                 **extra: str) -> dict[str, str]:
    opts = {"url": url, "dbtable": qualified(table, schema),
            "pushDownPredicate": str(push_down_predicate).lower()}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    if fetch_size is not None:
        opts["fetchsize"] = str(fetch_size)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update(partitionColumn=partition_column, lowerBound=str(lower_bound),
                    upperBound=str(upper_bound), numPartitions=str(num_partitions))
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_jdbc_table(spark: SparkSession, url: str, table: str, **options) -> DataFrame:
    """A database table by name; see :func:`jdbc_options` for the settings."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **options)).load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
                     **options) -> None:
    """Creates the database table and inserts every row; by default fails, leaving the
    existing table unchanged, when the table already exists."""
    opts = jdbc_options(url, table, **options)
    opts.pop("pushDownPredicate", None)
    opts.pop("fetchsize", None)
    df.write.format("jdbc").mode(mode).options(**opts).save()


def transfer_tables(spark: SparkSession, url: str, table_names: list[str],
                    write_to_warehouse: bool = False, database: str | None = None,
                    bucket_keys: dict[str, list[str]] | None = None, buckets: int = 64,
                    **options) -> DataFrame:
    """Exposes each listed database table as a session view under its own name and, when
    ``write_to_warehouse`` is set, stores it as a managed table under its own name,
    replacing an earlier copy. Tables named in ``bucket_keys`` are stored bucketed on
    those keys, so that later joins on them need no shuffle.

    Returns one row per name: ``table_name`` and ``row_count``, counted in Spark.
    """
    from tableworks.sources.catalog import store_bucketed

    counts = []
    for name in table_names:
        table = read_jdbc_table(spark, url, name, **options)
        table.createOrReplaceTempView(name)
        if write_to_warehouse:
            target = f"{database}.{name}" if database else name
            keys = (bucket_keys or {}).get(name)
            if keys:
                store_bucketed(table, target, keys, buckets)
            else:
                table.write.mode("overwrite").saveAsTable(target)
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionAll, counts)


def key_bounds(spark: SparkSession, url: str, table: str, key: str, schema: str | None = None,
               **options) -> tuple[int | None, int | None]:
    """Smallest and largest value of a numeric column, computed by the database."""
    bounds = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {qualified(table, schema)}) bounds"
    opts = jdbc_options(url, bounds, **{k: v for k, v in options.items()
                                        if k in ("user", "password", "driver")})
    row = spark.read.format("jdbc").options(**opts).load().first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def read_partitioned(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
                     schema: str | None = None, **options) -> DataFrame:
    """A database table read over ``num_partitions`` parallel connections, split into
    ranges of the numeric ``key`` between its smallest and largest value."""
    lo, hi = key_bounds(spark, url, table, key, schema, **options)
    if lo is None:
        return read_jdbc_table(spark, url, table, schema=schema, **options)
    return read_jdbc_table(spark, url, table, schema=schema, partition_column=key, lower_bound=int(lo),
                           upper_bound=int(hi) + 1, num_partitions=num_partitions, **options)
