"""Session helpers: where jobs keep the tables they write.

Jobs that persist tables (the clean bar table, the daily table, merge state,
stream checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    This is ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    On a cluster one of them must be set. Under a local master, where all tasks
    share one machine, a folder in the session's warehouse serves instead and
    becomes the SparkContext's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tideline_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None, tables_dir: str | None = None) -> str:
    """Folder for one job's tables: ``out_dir`` when given, else under the shared root.

    The default is ``<shared root>/tideline/<job>/<input digest>``: runs over
    different input folders never write into each other's tables, and a
    rerun over the same input finds its own.
    """
    if out_dir:
        return out_dir.rstrip("/")
    if tables_dir is None:
        return f"{shared_root(spark)}/tideline/{job}"
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/tideline/{job}/{digest}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of an input table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and return it with its lineage cut.

    Iterative fits (MLlib optimisers, k-means, forests, sweeps) scan their
    training rows many times; reading them from the checkpoint spares every
    pass, and every executor lost mid-fit, a recomputation from the raw bars.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
