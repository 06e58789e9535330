"""Session helpers: a local session for tests and tools, and the shared folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ledgerflow") -> SparkSession:
    """A local session with AQE on, the UI off and UTC time, for tests and tools."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate and output tables below it so that lineage is cut
    on storage every executor can read. When the setting is absent and Spark
    runs in local mode, a fresh folder is made and registered; on a cluster a
    missing setting is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder for one job run."""
    base = shared_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    This cuts the lineage: later branches of a plan that read the result see
    the same rows, whatever happens to executors or to adaptive planning.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Steps that run Python inside tasks (workbook decoding and writing) refer
    to functions of this package; the package is zipped on the driver and
    Spark copies the archive to every executor and adds it to its path.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="ledgerflow-pyfiles-")
    archive = os.path.join(target, "ledgerflow.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.join("ledgerflow", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def local_path(path: str) -> str:
    """A folder or file URI as a path for Python file functions.

    Workbooks are read and written with Python inside tasks, so their folders
    must be mounted on every machine; ``file:`` URIs are turned into paths,
    other schemes are refused.
    """
    if path.startswith("file:"):
        from urllib.parse import urlparse

        return urlparse(path).path
    if "://" in path:
        raise ValueError(f"workbook folders must be mounted paths, got {path}")
    return path
