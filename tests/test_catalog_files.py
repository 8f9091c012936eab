import pytest

from tableworks.plans import catalog_jobs as cj
from tableworks.plans import exports
from tableworks.session import fresh_folder, list_data_files
from tableworks.sources import sinks
from tests.helpers import assert_same_rows

JOBS = [
    (cj.persons_insert_values_job, cj.PERSONS_SQL),
    (cj.persons_external_copy_job, cj.PERSONS_SQL),
    (cj.database_create_use_job, cj.DATABASE_CREATE_USE_SQL),
    (cj.table_schema_report_job, cj.TABLE_SCHEMA_REPORT_SQL),
    (cj.table_preview_job, cj.TABLE_PREVIEW_SQL),
    (cj.movies_catalog_store_job, exports.MOVIES_ROWS_SQL),
    (exports.movies_parquet_roundtrip_job, exports.MOVIES_ROWS_SQL),
    (exports.movies_tsv_roundtrip_job, exports.MOVIES_ROWS_SQL),
    (exports.json_compressed_roundtrip_job, exports.CARS_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    try:
        assert_same_rows(job(spark, folder), folder, sql)
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_database_list_includes_default_and_name(spark, sf001):
    names = [r.namespace for r in cj.database_list_job(spark, sf001).collect()]
    spark.catalog.setCurrentDatabase("default")
    assert "default" in names and "analytics" in names and len(names) == len(set(names))


def test_database_create_use_keeps_tables_and_restores(spark, sf001, scratch):
    deps = spark.read.parquet(f"{sf001}/departments.parquet")
    cj.database_create_use(spark, deps, "keepdb", f"{scratch}/keepdb")
    spark.sql("CREATE TABLE keepdb.extra (x INT) USING parquet")
    out = cj.database_create_use(spark, deps, "KeepDB", restore=True).collect()
    assert out[0].current_database == "keepdb"
    assert spark.catalog.currentDatabase() == "keepdb"
    assert spark.catalog.tableExists("keepdb.extra")
    spark.catalog.setCurrentDatabase("default")
    assert sorted(spark.table("keepdb.departments").collect()) == sorted(deps.collect())


@pytest.mark.parametrize("codec", sorted(sinks.JSON_CODEC_EXTENSIONS))
def test_json_codecs_roundtrip(spark, odd, codec):
    cars = spark.read.parquet(f"{odd}/cars.parquet")
    target = fresh_folder(spark, f"codec-{codec}")
    back = exports.json_roundtrip(cars, target, codec)
    assert sorted(back.collect(), key=repr) == sorted(cars.collect(), key=repr)
    files = list_data_files(spark, target)
    assert files and all(f.endswith(sinks.JSON_CODEC_EXTENSIONS[codec]) for f in files)


def test_tsv_keeps_awkward_strings(spark):
    # Invented values covering separators, quotes, line breaks, spaces and empties.
    rows = [("a\tb", 1), (" pad ", 2), ('say "hi", ok', 3), ("two\nlines", 4), ("", 5), (None, 6), ("\\", 7)]
    df = spark.createDataFrame(rows, "s string, n bigint")
    back = exports.tsv_roundtrip(df, fresh_folder(spark, "tsv"))
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_persons_insert_twice_doubles(spark, sf001):
    db = cj._own_database(spark, "twice")
    emps = spark.read.parquet(f"{sf001}/employees.parquet")
    cj.persons_insert_values(spark, emps, f"{db}.persons")
    again = cj.persons_insert_values(spark, emps, f"{db}.persons")
    assert again.count() == 2 * emps.count()


def test_managed_table_exists_fails_unless_replace(spark, scratch, sf001):
    path = f"{scratch}/products-data"
    spark.read.parquet(f"{sf001}/products.parquet").write.parquet(path)
    db = cj._own_database(spark, "prod")
    got = cj.products_table_setup(spark, path, f"{db}.ManagedProducts", f"{db}.ext").collect()
    assert [(r.col_name, r.data_type) for r in got] == [("Productid", "int"), ("ProductName", "string"),
                                                        ("Category", "string"), ("Price", "float")]
    assert spark.table(f"{db}.ManagedProducts").count() == 0
    assert spark.table(f"{db}.ext").count() == spark.read.parquet(path).count()
    with pytest.raises(Exception):
        cj.products_table_setup(spark, path, f"{db}.ManagedProducts", f"{db}.ext2")
    cj.products_table_setup(spark, path, f"{db}.ManagedProducts", f"{db}.ext", replace=True)


def test_store_movies_twice_keeps_one_copy(spark, sf001, scratch):
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    cj.store_in_database(spark, movies, "movies", "twice_db", f"{scratch}/twice_db")
    again = cj.store_in_database(spark, movies, "movies", "twice_db")
    assert spark.catalog.currentDatabase() == "twice_db"
    spark.catalog.setCurrentDatabase("default")
    assert again.count() == movies.count()
