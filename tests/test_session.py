from tableworks.session import (fresh_folder, fresh_name, has_data_files, is_directory, list_data_files,
                                path_exists, shared_folder)


def test_shared_folder_is_the_checkpoint_folder(spark):
    root = shared_folder(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b and a.startswith(root + "/tableworks/x-")
    assert fresh_name("db") != fresh_name("db")


def test_data_file_helpers(spark):
    folder = fresh_folder(spark, "files")
    assert not path_exists(spark, folder) and not has_data_files(spark, folder)
    spark.range(3).coalesce(1).write.parquet(folder)
    assert is_directory(spark, folder) and has_data_files(spark, folder)
    files = list_data_files(spark, folder)
    assert len(files) == 1 and files[0].endswith(".parquet")
    assert not is_directory(spark, files[0]) and path_exists(spark, files[0])
