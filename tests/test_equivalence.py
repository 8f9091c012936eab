"""The same result computed two ways: stream against batch, SQL against DataFrame."""

import pytest
from pyspark.sql import functions as F

from tableworks.plans import cars, devices, orders
from tableworks.tables import read_table


def _rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_device_state_stream_equals_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    events = read_table(spark, folder, "device_events")
    assert _rows(devices.device_latest_status_job(spark, folder)) == _rows(devices.latest_status(events))
    assert _rows(devices.device_events_dedup_job(spark, folder)) == _rows(devices.first_arrivals(events))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_order_state_stream_equals_batch(spark, request, which):
    folder = request.getfixturevalue(which)
    feed = read_table(spark, folder, "internet_orders")
    assert _rows(orders.order_latest_version_job(spark, folder)) == _rows(orders.latest_orders(feed))


def test_sql_view_equals_filter_after_projection(spark, odd):
    table = read_table(spark, odd, "cars")
    via_sql = cars.car_names_by_sql(spark, table)
    via_df = table.select("Name").where(F.col("Origin") == "USA")
    assert _rows(via_sql) == _rows(via_df)
