"""User events: purchases with the view before them, and the values in JSON properties."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.operators.lookback import SLICE_SECONDS, time_slice, with_last_before
from tableworks.session import fresh_folder
from tableworks.tables import read_table

#: Levels of nesting that one pass unfolds.
LEVELS = 6


def purchase_last_view(events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Each purchase with the latest view by the same user strictly before it, however long ago.

    Rows equal in every column count once. Purchases without a user, a time or a view before
    them keep nulls.
    """
    events = events.where(F.col("event_type").isin("purchase", "view")).distinct()
    is_view = F.col("event_type") == "view"
    # Purchases come first among rows at one time, so they see earlier views only.
    rows = events.where(~is_view | F.col("ts").isNotNull()).select(
        "event_id", "user_id", "ts", "value", is_view.alias("is_view"), time_slice(events, "ts", slice_seconds).alias("slice"))
    view = F.when(F.col("is_view"), F.struct("event_id", "ts"))
    found = with_last_before(rows, {"view": view}, ["user_id"], "slice", ["ts", "is_view", "event_id"]).where("NOT is_view")
    seconds = F.expr("timestampdiff(MICROSECOND, view.ts, ts)") / 1e6
    return found.select("event_id", "user_id", F.col("ts").alias("purchased_at"), "value", F.col("view.event_id").alias("view_id"),
                        F.col("view.ts").alias("viewed_at"), seconds.alias("seconds_since"))


def _parsed(events: DataFrame, column: str) -> DataFrame:
    """Add ``json``, the column's text as a variant; null if it isn't one valid JSON text.

    The parser ignores what follows a value. Within an array and within an object, only a
    single value parses both ways.
    """
    text = F.col(column)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_variant_get(in_array, "$[0]", "variant").isNotNull() & F.try_variant_get(in_array, "$[1]", "variant").isNull()
    return events.withColumn("json", F.when(alone, F.try_variant_get(in_object, "$.v", "variant")))


def _nesting(column: str):
    """How deep the brackets of a JSON text are nested."""
    brackets = F.regexp_replace(F.regexp_replace(column, r'"(\\.|[^"\\])*+"', ""), r"[^\[\]{}]+", "")
    step = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def walk(state, bracket):
        now = state["now"] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    return F.aggregate(F.filter(F.split(brackets, ""), lambda b: b != ""), step, walk, lambda state: state["most"])


def _unfolded(rows: DataFrame) -> DataFrame:
    """Replace every filled object and array by what it holds, one level down."""
    kind, text = F.schema_of_variant("json"), F.to_json("json")
    filled = (kind.startswith("OBJECT<") | kind.startswith("ARRAY<")) & ~text.isin("{}", "[]")
    rows = rows.withColumn("inside", F.when(filled, F.col("json")))
    held = rows.lateralJoin(rows.sparkSession.tvf.variant_explode_outer(F.col("inside").outer()))
    key = F.coalesce(F.replace(F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")), F.col("pos").cast("string"))
    return held.select("event_id", "event_type", F.when(F.col("pos").isNull(), F.col("path")).otherwise(
        F.concat("path", F.lit("/"), key)).alias("path"), F.when(F.col("pos").isNull(), F.col("json")).otherwise(F.col("value")).alias("json"))


def event_property_values(events: DataFrame) -> DataFrame:
    """One row for each value in the events' properties, with its place as a JSON Pointer, its kind and itself.

    A field whose kind differs between records keeps every value. Empty objects and arrays
    are values. Rows whose properties are null or not valid JSON give none.
    """
    rows = _parsed(events, "props").where("json IS NOT NULL")
    depth = rows.agg(F.max(_nesting("props"))).first()[0] or 0
    rows = rows.select("event_id", "event_type", F.lit("").alias("path"), "json")
    for level in range(depth):
        if level and level % LEVELS == 0:  # deep texts are unfolded in steps, each with a plan of bounded size
            path = fresh_folder(rows.sparkSession, "event-properties")
            rows.write.parquet(path)
            rows = rows.sparkSession.read.parquet(path)
        rows = _unfolded(rows)
    kind = F.regexp_extract(F.schema_of_variant("json"), "^[A-Z]+", 0)
    named = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").when(
        kind == "OBJECT", "object").when(kind == "ARRAY", "array").otherwise("number")
    values = rows.withColumn("kind", named)

    def only(name: str, spark_type: str):
        return F.when(F.col("kind") == name, F.try_variant_get("json", "$", spark_type)).alias(f"{name.replace('string', 'text')}_value")

    return values.select("event_id", "event_type", "path", "kind", only("string", "string"), only("number", "double"), only("boolean", "boolean"))


def unreadable_events(events: DataFrame) -> DataFrame:
    """The events, unchanged, whose properties aren't a single valid JSON text or repeat a field name."""
    return _parsed(events, "props").where("props IS NOT NULL AND json IS NULL").select(*events.columns)


def purchase_last_view_job(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_last_view(read_table(spark, folder, "events"))


def event_property_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """All property values; unreadable events go to a quarantine table, whose place is logged."""
    events, quarantine = read_table(spark, folder, "events"), fresh_folder(spark, "event-quarantine")
    unreadable_events(events).write.parquet(quarantine)
    logging.getLogger(__name__).info("Events with unreadable properties are in %s", quarantine)
    return event_property_values(events)


PURCHASE_LAST_VIEW_SQL = """
WITH rows AS (SELECT DISTINCT * FROM events),
views AS (SELECT user_id, ts, max(event_id) AS view_id FROM rows WHERE event_type = 'view' AND ts IS NOT NULL GROUP BY ALL)
SELECT event_id, p.user_id, p.ts AS purchased_at, value, view_id, v.ts AS viewed_at, epoch_us(p.ts - v.ts) / 1e6 AS seconds_since
FROM (SELECT * FROM rows WHERE event_type = 'purchase') p ASOF LEFT JOIN views v ON p.user_id = v.user_id AND p.ts > v.ts
"""

EVENT_PROPERTY_VALUES_SQL = """
SELECT event_id, event_type, '/' || unnest(json_keys(props)) AS path, 'number' AS kind, NULL AS text_value,
       CAST(props ->> '$.k' AS DOUBLE) AS number_value, NULL AS boolean_value FROM events
"""
