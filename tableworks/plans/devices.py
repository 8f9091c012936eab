"""Device status feed: latest status per device, first arrival per event, readings by the
hour and spells of activity, all kept up to date from a stream, and outages.

Device ``gw-7f3a-0001`` alone sends about a tenth of the feed. Both reductions are
``max``/``min`` aggregates over a struct, combined per task before the shuffle, so the hot
device contributes one partial row per task rather than all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.operators.latest import first_per_key, latest_per_key
from tableworks.operators.lookback import SLICE_SECONDS, time_slice, with_last_before
from tableworks.session import fresh_folder
from tableworks.streaming.state import PART, merge_stream, read_state_or_empty, upsert_stream
from tableworks.tables import read_table, streamable_path

# Latest report: greatest event time, then greatest event id (late rows count by event time).
STATUS_ORDER = ["event_time", "event_id"]
# First copy of an event: earliest arrival, then the smaller landing file name.
ARRIVAL_ORDER = ["arrival_time", "source_file"]
STATUS_COLUMNS = ["device", "status", "event_time", "event_id"]
#: What tells events apart; other rows with the same values are copies.
EVENT_KEY = ["device", "event_id", "event_time"]
DOWN = ["offline", "error"]
PAUSE_HOURS = 6


def latest_status(events: DataFrame) -> DataFrame:
    """One row per device: the status of its latest report (batch form)."""
    return latest_per_key(events.select(*STATUS_COLUMNS), ["device"], STATUS_ORDER)


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy that arrived first (batch form)."""
    return first_per_key(events, ["event_id"], ARRIVAL_ORDER)


def _feed_stream(spark: SparkSession, feed_path: str) -> DataFrame:
    schema = spark.read.parquet(feed_path).schema
    return spark.readStream.schema(schema).parquet(streamable_path(spark, feed_path))


def latest_status_stream(spark: SparkSession, feed_path: str, state: str, checkpoint: str) -> DataFrame:
    """Reads the feed as a stream and keeps the latest status per device in ``state``."""
    stream = _feed_stream(spark, feed_path).select(*STATUS_COLUMNS)
    upsert_stream(stream, state, checkpoint, ["device"], STATUS_ORDER, latest=True)
    return read_state_or_empty(spark, state, stream.schema)


def first_arrivals_stream(spark: SparkSession, feed_path: str, state: str, checkpoint: str) -> DataFrame:
    """Reads the feed as a stream and keeps the first arrival of each event in ``state``."""
    stream = _feed_stream(spark, feed_path)
    upsert_stream(stream, state, checkpoint, ["event_id"], ARRIVAL_ORDER, latest=False)
    return read_state_or_empty(spark, state, stream.schema)


def _slot(seconds: int):
    """The start of the stretch of so many seconds, counted from 1970 in UTC, that an event lies in."""
    return F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / seconds) * seconds)


def _keep_events(spark: SparkSession, feed_path: str, state: str, checkpoint: str, summarise) -> None:
    """Reads the feed as a stream and keeps its events, each once, and a summary of them by day.

    A late or repeated record changes only the day of its event.
    """
    stream = _feed_stream(spark, feed_path).select(*EVENT_KEY, "reading")
    merge_stream(stream, state, checkpoint, F.floor(F.unix_seconds("event_time") / 86_400),
                 lambda rows: rows.groupBy(*EVENT_KEY).agg(F.max("reading").alias("reading")), summarise)


def hourly_readings_stream(spark: SparkSession, feed_path: str, state: str, checkpoint: str) -> DataFrame:
    """Events and readings of every device and UTC hour; an event counts however late it comes."""
    def by_hour(events: DataFrame) -> DataFrame:
        return events.groupBy(PART, "device", _slot(3_600).alias("hour_start")).agg(
            F.count("*").alias("n_events"), F.count("reading").alias("n_readings"), F.avg("reading").alias("avg_reading"),
            F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"))

    _keep_events(spark, feed_path, state, checkpoint, by_hour)
    return read_state_or_empty(spark, f"{state}/summary", "device string, hour_start timestamp, n_events long, n_readings long, "
                                                          "avg_reading double, min_reading double, max_reading double")


def activity_spells_stream(spark: SparkSession, feed_path: str, state: str, checkpoint: str,
                           pause_hours: int = PAUSE_HOURS) -> DataFrame:
    """Spells of activity of every device, parted by pauses of at least ``pause_hours``.

    Events in one stretch of time as long as the pause always belong together, so the state
    keeps one row for each such stretch, and only these are put in order.
    """
    pause = pause_hours * 3_600

    def by_stretch(events: DataFrame) -> DataFrame:
        return events.groupBy(PART, "device", _slot(pause).alias("stretch")).agg(
            F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count("*").alias("n_events"))

    _keep_events(spark, feed_path, state, checkpoint, by_stretch)
    stretches = read_state_or_empty(spark, f"{state}/summary", "device string, stretch timestamp, started_at timestamp, "
                                                               "ended_at timestamp, n_events long")
    in_order = Window.partitionBy("device").orderBy("started_at")
    waited = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    begins = F.coalesce((waited >= pause * 1_000_000).cast("int"), F.lit(1))
    return stretches.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_order)).groupBy("device", "spell").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_events").alias("n_events")).drop("spell")


def device_outages(events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Unbroken runs of offline or error reports of each device, and when the next other report came.

    Runs are found in slices of time and go on across their borders, so a device that sends
    much of the feed is never put in order as a whole.
    """
    status, order, down = F.lower(F.trim("status")), ["event_time", "event_id"], F.col("down")
    known = events.where(status != "").groupBy(*EVENT_KEY).agg(F.min(status).isin(DOWN).alias("down"))
    # Dealt out once, both for the order within slices and for the summary of each slice.
    dealt = known.where("device IS NOT NULL").withColumn("slice", time_slice(known, "event_time", slice_seconds)).repartition("device", "slice")
    # The events of a run and the one that ends it have the same last good event before them.
    after = with_last_before(dealt, {"was_down": down, "last_good": F.when(~down, F.struct(*order))}, ["device"], "slice", order)
    begins = down & ~F.coalesce("was_down", F.lit(False))
    runs = after.where("down OR was_down").groupBy("device", "last_good").agg(
        F.min(F.when(begins, F.col("event_time"))).alias("started_at"), F.min(F.when(begins, F.col("event_id"))).alias("first_event_id"),
        F.min(F.when(~down, F.col("event_time"))).alias("ended_at"), F.count_if("down").alias("n_events")).drop("last_good")
    # Events without a device follow none, so each is a run of its own.
    alone = known.where("device IS NULL AND down").select(
        "device", F.col("event_time").alias("started_at"), F.col("event_id").alias("first_event_id"),
        F.lit(None).cast(known.schema["event_time"].dataType).alias("ended_at"), F.lit(1).cast("long").alias("n_events"))
    return runs.union(alone)


def device_hourly_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "device-hours")
    return hourly_readings_stream(spark, f"{folder.rstrip('/')}/device_events.parquet", f"{work}/state", f"{work}/checkpoint")


def device_activity_spells_job(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "device-spells")
    return activity_spells_stream(spark, f"{folder.rstrip('/')}/device_events.parquet", f"{work}/state", f"{work}/checkpoint")


def device_outages_job(spark: SparkSession, folder: str) -> DataFrame:
    return device_outages(read_table(spark, folder, "device_events"))


def device_latest_status_job(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "device-status")
    return latest_status_stream(spark, f"{folder.rstrip('/')}/device_events.parquet",
                                f"{work}/state", f"{work}/checkpoint")


def device_events_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "device-dedup")
    return first_arrivals_stream(spark, f"{folder.rstrip('/')}/device_events.parquet",
                                 f"{work}/state", f"{work}/checkpoint")


DEVICE_LATEST_STATUS_SQL = """
SELECT device, status, event_time, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY device ORDER BY event_time DESC, event_id DESC, status DESC NULLS LAST) AS rn
  FROM device_events) WHERE rn = 1
"""

DEVICE_EVENTS_DEDUP_SQL = """
SELECT event_id, device, status, reading, event_time, arrival_time, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, source_file, device NULLS FIRST,
                                   status NULLS FIRST, reading NULLS FIRST, event_time NULLS FIRST) AS rn
  FROM device_events) WHERE rn = 1
"""

DEVICE_HOURLY_READINGS_SQL = """
WITH events AS (SELECT device, event_id, event_time, max(reading) AS reading FROM device_events GROUP BY ALL)
SELECT device, date_trunc('hour', event_time) AS hour_start, count(*) AS n_events, count(reading) AS n_readings,
       avg(reading) AS avg_reading, min(reading) AS min_reading, max(reading) AS max_reading
FROM events GROUP BY ALL
"""

DEVICE_ACTIVITY_SPELLS_SQL = """
WITH events AS (SELECT DISTINCT device, event_id, event_time FROM device_events),
marked AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER w < INTERVAL 6 HOUR THEN 0 ELSE 1 END AS begins
           FROM events WINDOW w AS (PARTITION BY device ORDER BY event_time, event_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY device ORDER BY event_time, event_id) AS spell FROM marked)
SELECT device, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n_events FROM numbered GROUP BY device, spell
"""

DEVICE_OUTAGES_SQL = """
WITH known AS (SELECT device, event_id, event_time, min(nullif(lower(trim(status)), '')) IN ('offline', 'error') AS down
               FROM device_events GROUP BY ALL HAVING down IS NOT NULL),
marked AS (SELECT *, lead(event_time) OVER w AS next_time, CASE WHEN lag(down) OVER w = down THEN 0 ELSE 1 END AS begins
           FROM known WINDOW w AS (PARTITION BY device ORDER BY event_time, event_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY device ORDER BY event_time, event_id) AS run FROM marked)
SELECT device, min(event_time) AS started_at, arg_min(event_id, (event_time, event_id)) AS first_event_id,
       last(next_time ORDER BY event_time, event_id) AS ended_at, count(*) AS n_events
FROM numbered WHERE down GROUP BY device, run
"""
