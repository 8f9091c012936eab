"""Catalog jobs: a working database, stored tables, the persons tables built from
employees, external tables over existing files, the products table setup, and schema and
preview reports.

Jobs name tables by qualified name wherever they can, so they behave the same whatever
database is current when they run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.inspect import table_schema
from tableworks.operators.ordering import preview
from tableworks.schemas import PERSON_COLUMNS, PRODUCT_TABLE_COLUMNS
from tableworks.session import fresh_folder, fresh_name
from tableworks.sources.catalog import (create_database, create_managed_table, insert_rows,
                                        list_databases, quote_name, register_external, sql_string,
                                        store_table, using_database)
from tableworks.tables import read_table

WORK_DATABASE = "analytics"
PREVIEW_ROWS = 20

# Options of the comma-delimited persons text table: keep spaces exactly as stored.
DELIMITED_TABLE_OPTIONS = {"sep": ",", "header": "false",
                           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def database_create_use(spark: SparkSession, departments: DataFrame, name: str = WORK_DATABASE,
                        location: str | None = None, restore: bool = False) -> DataFrame:
    """Creates database ``name`` if missing, makes it current, stores departments in it
    and reports the current database (restoring the previous one if ``restore``)."""
    create_database(spark, name, location)
    with using_database(spark, name, restore=restore):
        store_table(departments, f"{quote_name(name)}.departments")
        current = spark.catalog.getDatabase(spark.catalog.currentDatabase()).name.lower()
    return spark.createDataFrame([(current,)], "current_database string")


def database_list(spark: SparkSession, departments: DataFrame, name: str = WORK_DATABASE,
                  location: str | None = None) -> DataFrame:
    """Stores departments in database ``name`` (created if missing) and lists the
    session catalog's databases."""
    create_database(spark, name, location)
    store_table(departments, f"{quote_name(name)}.departments")
    return list_databases(spark)


def store_in_database(spark: SparkSession, df: DataFrame, table: str, database: str = WORK_DATABASE,
                      location: str | None = None) -> DataFrame:
    """Creates the database if missing, makes it current, replaces managed table
    ``table`` with ``df`` and returns it read back by qualified name."""
    create_database(spark, database, location)
    with using_database(spark, database, restore=False):
        qualified = f"{quote_name(database)}.{quote_name(table)}"
        store_table(df, qualified)
    return spark.table(qualified)


def persons_from_employees(employees: DataFrame) -> DataFrame:
    """``id`` = emp_no, ``name`` = first name, a space and last name exactly as stored."""
    return employees.select(F.col("emp_no").cast("bigint").alias("id"),
                            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"))


def persons_insert_values(spark: SparkSession, employees: DataFrame, table: str = "persons") -> DataFrame:
    """Creates managed table ``table`` (id bigint, name string) if missing and appends one
    row per employee; returns the table's rows afterwards."""
    create_managed_table(spark, table, PERSON_COLUMNS, if_not_exists=True)
    insert_rows(persons_from_employees(employees), table)
    return spark.table(table)


def persons_external_copy(spark: SparkSession, employees: DataFrame, location: str,
                          persons: str = "persons", external: str = "persons_external") -> DataFrame:
    """Fills managed ``persons`` from employees, declares ``external`` as comma-delimited
    text at ``location`` and appends every persons row to it by position."""
    persons_insert_values(spark, employees, persons)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(external)} (id BIGINT, name STRING) USING csv "
              "OPTIONS (" + ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in DELIMITED_TABLE_OPTIONS.items())
              + f") LOCATION {sql_string(location)}")
    insert_rows(spark.table(persons), external)
    return spark.table(external)


STOCK_TEXT_COLUMNS = [("symbol", "STRING"), ("date", "STRING"), ("price", "DOUBLE")]


def declare_csv_table(spark: SparkSession, path: str, table: str = "flights_csv",
                      columns: list[tuple[str, str]] | None = None, replace: bool = True) -> DataFrame:
    """Declares CSV files with a header at ``path`` as an external table and reads it."""
    register_external(spark, table, path, "csv", columns or STOCK_TEXT_COLUMNS,
                      {"header": "true", "ignoreLeadingWhiteSpace": "false",
                       "ignoreTrailingWhiteSpace": "false"}, replace=replace)
    return spark.table(table)


def products_table_setup(spark: SparkSession, products_path: str, managed: str = "default.ManagedProducts",
                         external: str = "default.products_external", fmt: str = "parquet",
                         replace: bool = False) -> DataFrame:
    """Creates the empty typed managed products table and registers product data already
    at ``products_path`` as an external table; returns the managed table's columns.

    An existing managed table fails the job unless ``replace`` is set.
    """
    create_managed_table(spark, managed, PRODUCT_TABLE_COLUMNS, fmt=fmt, if_not_exists=False, replace=replace)
    register_external(spark, external, products_path, fmt, replace=replace)
    return table_schema(spark.table(managed), with_nullable=False)


def table_schema_report(df: DataFrame) -> DataFrame:
    return table_schema(df, with_nullable=True)


def table_preview(df: DataFrame, n: int = PREVIEW_ROWS, order_by: list[str] | None = None) -> DataFrame:
    return preview(df, n, order_by if order_by is not None else ["emp_no"])


# ---- jobs over a data folder -------------------------------------------------------------

def database_create_use_job(spark: SparkSession, folder: str) -> DataFrame:
    return database_create_use(spark, read_table(spark, folder, "departments"), WORK_DATABASE,
                               fresh_folder(spark, "analytics-db"))


def database_list_job(spark: SparkSession, folder: str) -> DataFrame:
    return database_list(spark, read_table(spark, folder, "departments"), WORK_DATABASE,
                         fresh_folder(spark, "analytics-db"))


def movies_catalog_store_job(spark: SparkSession, folder: str) -> DataFrame:
    return store_in_database(spark, read_table(spark, folder, "movies"), "movies", WORK_DATABASE,
                             fresh_folder(spark, "analytics-db"))


def _own_database(spark: SparkSession, label: str) -> str:
    name = fresh_name(label)
    create_database(spark, name, fresh_folder(spark, label))
    return name


def persons_insert_values_job(spark: SparkSession, folder: str) -> DataFrame:
    db = _own_database(spark, "people")
    return persons_insert_values(spark, read_table(spark, folder, "employees"), f"{db}.persons")


def persons_external_copy_job(spark: SparkSession, folder: str) -> DataFrame:
    db = _own_database(spark, "people")
    return persons_external_copy(spark, read_table(spark, folder, "employees"),
                                 fresh_folder(spark, "persons-text"), f"{db}.persons", f"{db}.persons_external")


def table_schema_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_schema_report(read_table(spark, folder, "employees"))


def table_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return table_preview(read_table(spark, folder, "employees"))


PERSONS_SQL = "SELECT CAST(emp_no AS BIGINT) AS id, first_name || ' ' || last_name AS name FROM employees"

DATABASE_CREATE_USE_SQL = "SELECT 'analytics' AS current_database"

TABLE_SCHEMA_REPORT_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS col_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
                        WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS data_type,
       true AS nullable
FROM (DESCRIBE employees)
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM employees
ORDER BY emp_no NULLS FIRST, birth_date NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
         gender NULLS FIRST, hire_date NULLS FIRST
LIMIT 20
"""
