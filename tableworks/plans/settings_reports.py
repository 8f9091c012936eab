"""Movie jobs steered by SQL text, as it stands in a settings file, and stamped loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.session import fresh_folder
from tableworks.tables import read_table

REPORT_COLUMNS = ("Title", "US_Gross", "Worldwide_Gross", "US_Gross + Worldwide_Gross as Total_Gross")
REPORT_CONDITION = "Major_Genre = 'Comedy' and IMDB_Rating > 6"

#: Rules that a catalog row should keep, by name.
CATALOG_RULES = {
    "title": "Title is not null",
    "gross": "Worldwide_Gross >= US_Gross",
    "dvd": "US_DVD_Sales <= Worldwide_Gross",
    "release": "Release_Date not in ('', 'TBD', 'unknown')",
}


def text_report(rows: DataFrame, columns: tuple[str, ...] = REPORT_COLUMNS, condition: str = REPORT_CONDITION) -> DataFrame:
    """The rows for which a condition is true, with the columns asked for, both as SQL text."""
    return rows.where(condition).selectExpr(*columns)


def rule_audit(rows: DataFrame, rules: dict[str, str], accepted: str, quarantine: str) -> DataFrame:
    """How many rows pass, break or leave open each rule, a condition as SQL text.

    Rows that break a rule are written to ``quarantine``, all others to ``accepted``. A
    condition that can't be resolved fails before anything is written.
    """
    passed = {name: F.expr(condition) for name, condition in rules.items()}
    counts = rows.agg(*[F.struct(F.lit(name).alias("rule"), F.count_if(ok).alias("n_passed"), F.count_if(~ok).alias("n_failed"),
                                 F.count_if(ok.isNull()).alias("n_unknown")).alias(name) for name, ok in passed.items()])
    broken = F.lit(False)
    for ok in passed.values():
        broken = broken | F.coalesce(~ok, F.lit(False))
    rows.where(broken).write.parquet(quarantine)
    rows.where(~broken).write.parquet(accepted)
    return counts.select(F.inline(F.array(*[F.col(f"`{name}`") for name in rules])))


def stamped_load(rows: DataFrame, target: str) -> DataFrame:
    """Store rows with the date and time of the load, and report on the stamps in one row."""
    spark = rows.sparkSession
    now = lambda: spark.range(1).select(F.current_timestamp()).first()[0]
    began = now()
    rows.withColumns({"Today": F.current_date(), "Right_Now": F.current_timestamp()}).write.parquet(target)
    ended = now()
    stored = spark.read.parquet(target)
    return stored.agg(
        F.count("*").alias("n_rows"), F.count_distinct("Today").alias("n_days"), F.count_distinct("Right_Now").alias("n_times"),
        F.coalesce(F.every(F.col("Today") == F.to_date("Right_Now")), F.lit(True)).alias("same_day"),
        F.coalesce(F.every(F.col("Right_Now").between(F.lit(began), F.lit(ended))), F.lit(True)).alias("in_run"))


def movie_text_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return text_report(read_table(spark, folder, "movies"))


def movie_rule_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    target = fresh_folder(spark, "movie-audit")
    return rule_audit(read_table(spark, folder, "movies"), CATALOG_RULES, f"{target}/accepted", f"{target}/quarantine")


def movies_stamped_load_job(spark: SparkSession, folder: str) -> DataFrame:
    return stamped_load(read_table(spark, folder, "movies"), fresh_folder(spark, "movies-stamped"))


MOVIE_TEXT_REPORT_SQL = """
SELECT Title, US_Gross, Worldwide_Gross, US_Gross + Worldwide_Gross AS Total_Gross FROM movies
WHERE Major_Genre = 'Comedy' AND IMDB_Rating > 6
"""
MOVIE_RULE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {rule}) AS n_passed, count(*) FILTER (WHERE NOT ({rule})) AS n_failed, "
    f"count(*) FILTER (WHERE ({rule}) IS NULL) AS n_unknown FROM movies" for name, rule in CATALOG_RULES.items())
MOVIES_STAMPED_LOAD_SQL = """
SELECT count(*) AS n_rows, least(count(*), 1) AS n_days, least(count(*), 1) AS n_times, true AS same_day, true AS in_run FROM movies
"""
