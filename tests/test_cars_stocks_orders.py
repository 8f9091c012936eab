import pytest

from tableworks.plans import cars, devices, orders, stocks
from tests.helpers import assert_same_rows

CAR_JOBS = [(getattr(cars, n + "_job"), getattr(cars, n.upper() + "_SQL")) for n in [
    "powerful_us_cars", "car_keyword_regex", "car_keyword_contains", "car_weight_kg", "non_us_cars",
    "car_origins", "car_name_case_forms", "car_regex_rewrite", "car_columns_reshape", "us_car_names_sql"]]
OTHER_JOBS = [
    (stocks.stock_symbol_summary_job, stocks.STOCK_SYMBOL_SUMMARY_SQL),
    (orders.order_basket_products_job, orders.ORDER_BASKET_PRODUCTS_SQL),
    (orders.product_order_reach_job, orders.PRODUCT_ORDER_REACH_SQL),
    (orders.order_latest_version_job, orders.ORDER_LATEST_VERSION_SQL),
    (devices.device_latest_status_job, devices.DEVICE_LATEST_STATUS_SQL),
    (devices.device_events_dedup_job, devices.DEVICE_EVENTS_DEDUP_SQL),
]
JOBS = CAR_JOBS + OTHER_JOBS


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


CAR_DDL = "Name string, Origin string, Horsepower bigint"


def test_keyword_rules(spark):
    c = spark.createDataFrame([("ford pinto", "USA", 1), ("FORD GALAXIE", "USA", 1), ("a.b car", "X", 1),
                               ("axb car", "X", 1), (None, "X", 1), ("vw 1+1", "X", 1)], CAR_DDL)
    def names(df):
        return sorted(r.Name for r in df.collect())

    assert names(cars.cars_by_keyword_regex(c)) == ["ford pinto"]
    assert names(cars.cars_by_keyword_regex(c, ["A.B", ""])) == ["a.b car"]
    assert names(cars.cars_by_keyword_regex(c, ["1+1"])) == ["vw 1+1"]
    assert names(cars.cars_by_keyword_regex(c, [])) == []
    assert names(cars.cars_by_keyword_regex(c, [""])) == []
    for kws in (None, ["A.B", ""], ["1+1"], [], [""]):
        assert names(cars.cars_by_keyword_contains(c, kws)) == names(cars.cars_by_keyword_regex(c, kws))


def test_regex_rewrite_replaces_every_match(spark):
    c = spark.createDataFrame([("vw golf vw", "X", 1), ("volkswagen", "X", 1), ("ford", "X", 1)], CAR_DDL)
    got = sorted((r.regex_extract, r.regex_replace) for r in cars.car_regex_rewrite(c).collect())
    assert got == [("volkswagen", "People's car"), ("vw", "People's car golf People's car")]
    dollars = cars.car_regex_rewrite(c, "vw", "$1 \\x").collect()
    assert sorted(r.regex_replace for r in dollars) == ["$1 \\x golf $1 \\x"]


def test_latest_order_version_ties_and_repeats(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    o = spark.createDataFrame(
        [(1, 5, [1, 1, 2], t, "placed", t), (1, 5, [1, 1, 2], t, "placed", t),
         (1, 5, [1, 2], t, "paid", t + dt.timedelta(hours=1)), (2, 6, None, t, "placed", t)],
        "order_id bigint, customer_id bigint, product_ids array<bigint>, order_time timestamp, status string, updated_at timestamp")
    got = {r.order_id: r.status for r in orders.latest_orders(o).collect()}
    assert got == {1: "paid", 2: "placed"}
    p = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0)], "product_id bigint, product_name string, price float")
    reach = {r.product_id: (r.n_orders, r.units) for r in orders.product_order_reach(o, p).collect()}
    assert reach == {1: (1, 1), 2: (1, 1), 3: (0, 0)}
    pairs = orders.order_basket_products(o, p).collect()
    assert sorted((r.order_id, r.status, r.product_id) for r in pairs) == [
        (1, "paid", 1), (1, "paid", 2), (1, "placed", 1), (1, "placed", 1), (1, "placed", 2), (1, "placed", 2)]


def test_upsert_replay_is_idempotent(spark, scratch):
    from tableworks.streaming.state import read_state, upsert_batch
    state = f"{scratch}/state-replay"
    b0 = spark.createDataFrame([("d1", 1, "a"), ("d2", 1, "b")], "device string, t int, status string")
    b1 = spark.createDataFrame([("d1", 2, "c"), ("d2", 0, "z")], "device string, t int, status string")
    upsert_batch(b0, 0, state, ["device"], ["t"])
    upsert_batch(b1, 1, state, ["device"], ["t"])
    upsert_batch(b1, 1, state, ["device"], ["t"])
    got = sorted(tuple(r) for r in read_state(spark, state).collect())
    assert got == [("d1", 2, "c"), ("d2", 1, "b")]
