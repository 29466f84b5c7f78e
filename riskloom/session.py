"""Session helpers: building a session and finding the shared folders.

Jobs never pick a machine-local folder on their own.  Iterative jobs cut their
lineage with ``DataFrame.checkpoint()`` in the folder the cluster names in
``spark.checkpoint.dir``; jobs that store tables write below the folder named
in ``spark.riskloom.warehouse`` (or, when that is unset, a ``riskloom``
folder inside the checkpoint folder).  Without ``spark.checkpoint.dir`` both lie
below ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.riskloom.warehouse"


def build_session(master: str = "local[*]", app_name: str = "riskloom", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library relies on (UTC clock, adaptive execution)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, else one below the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the context so ``checkpoint()`` works."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs store."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return configured.rstrip("/") if configured else shared_dir(spark) + "/riskloom"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whatever file system the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(found)
    return [status.getPath().getName() for status in listed]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing is ever written there before."""
    return f"{warehouse_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared storage and return a scan of it.

    This cuts the lineage like ``checkpoint()``, but computes the last stage once,
    and later steps read only the columns they need.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
