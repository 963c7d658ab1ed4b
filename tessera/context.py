"""Session-level helpers: where jobs keep what they write, and shipping the package.

Jobs that write (snapshots, quarantine tables, logs, stream checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``, which must be shared by all
executors, or under the SQL warehouse where that setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints")
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or reuse a folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/tessera/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading it back.

    Used to cut lineage in iterative jobs and to pin results that later writes could change.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers before a job runs Python code.

    The package is zipped once per Spark application and added with ``addPyFile``, which
    copies it to every executor; installing the package on the executors instead makes
    this a no-op in effect.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tessera-package-"), "tessera.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.join("tessera", os.path.relpath(path, root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
