"""Session helpers: a configured local session for tests and a shared scratch area.

Jobs that write (keyed tables, indexes, report folders, stream checkpoints) place
their output under the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster that folder must be shared storage; a machine-local temporary folder is only
chosen when the setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "starloom") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the context). When
    neither is set and the master is local, a fresh temporary folder is created and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="starloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_workspaces: list[str] = []


def new_workspace(spark: SparkSession, job: str, keep: bool = False) -> str:
    """A fresh, uniquely named folder under the scratch root for one job run.

    :func:`remove_workspaces` removes it, unless it is to ``keep`` for later sessions.
    """
    path = f"{scratch_root(spark)}/starloom/{job}-{uuid.uuid4().hex[:12]}"
    if not keep:
        _workspaces.append(path)
    return path


def remove_workspaces(spark: SparkSession) -> None:
    """Remove the folders that this process's jobs have made so far.

    Call it once the results are written elsewhere or no longer needed: DataFrames
    that jobs returned may still read from these folders.
    """
    while _workspaces:
        path = spark._jvm.org.apache.hadoop.fs.Path(_workspaces.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Cuts the lineage with files that every executor can reach, so a lost executor
    costs no recomputation of earlier steps.
    """
    path = new_workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers, once per Spark application.

    Python UDFs refer to their functions by module, so every executor needs the
    package. In local mode it is zipped and added with ``addPyFile``. On a cluster
    it is deployed like any PySpark dependency (``spark-submit --py-files`` or an
    installed wheel), so nothing is written to a machine-local folder there.
    """
    import os
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _shipped or not sc.master.startswith("local"):
        return
    here = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(here)
    archive = os.path.join(tempfile.mkdtemp(prefix="starloom-py-"), "starloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(here):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
