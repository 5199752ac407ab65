"""Where jobs put intermediate and demonstration output.

The shared folder is the session's ``spark.checkpoint.dir``; on a cluster it
names shared storage. Only when it is unset (a local session) is a folder
under the warehouse directory used and registered as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system's scheme. A path without one is on the session's default file system.

    Tasks that write files themselves need the scheme: to them a plain path is
    on their machine's own disk.
    """
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate output, with its scheme."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse.rstrip('/')}/_ordermill_work"
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return qualified(spark, root).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of ``name`` under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as the table ``name`` of a new run folder and read back."""
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
