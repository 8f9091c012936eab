"""Session helpers and the shared working folder.

Jobs that write intermediate files, checkpoints or tables put them under the folder the
cluster names in ``spark.checkpoint.dir``. That setting is read from the running session;
only when it is unset (as on a laptop) is a folder under the warehouse directory taken and
registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tableworks",
                  config: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (config or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_trailing_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and len(path) > 1 else path


def check_shared(master: str, folder: str) -> None:
    """Refuse a folder on the local disk where executors run on other machines."""
    if not master.startswith("local") and (folder.startswith("file:") or "://" not in folder and folder.startswith("/")):
        raise ValueError(f"{folder} is a local folder, which the executors of {master} don't share; "
                         "name a shared one in spark.checkpoint.dir")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be visible to every executor."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_trailing_slash(current)
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = _strip_trailing_slash(warehouse) + "/_checkpoints"
        check_shared(sc.master, configured)
    sc.setCheckpointDir(configured)
    return _strip_trailing_slash(sc.getCheckpointDir() or configured)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/tableworks/{label}-{uuid.uuid4().hex[:12]}"


def fresh_name(label: str) -> str:
    """A catalog-safe unique name, for databases and tables made by one run."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder (searched recursively) holds a file not hidden by ``_`` or ``.``."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the non-hidden files under a folder (recursive)."""
    fs, hpath = hadoop_path(spark, path)
    out = []
    if not fs.exists(hpath):
        return out
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        p = files.next().getPath()
        if not p.getName().startswith(("_", ".")):
            out.append(p.toString())
    return out
