"""Session helpers: building a session and staging intermediate tables.

A staged table cuts a long lineage so that several passes over it (the
percentile passes, then the trim) read a written table instead of re-running
the join that produced it.  Staged tables go to the shared folder the cluster
names in ``spark.checkpoint.dir``, so an executor lost mid-job costs a
re-read, never a recomputation of the whole lineage.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "listinglens", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is configured."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` where none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark) or fallback


def run_folder(spark: SparkSession, name: str) -> str | None:
    """A new folder name under the checkpoint folder for one run of ``name``."""
    root = checkpoint_dir(spark)
    if root is None:
        return None
    return f"{root.rstrip('/')}/listinglens/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    The read-back table keeps the column types, and later filters and
    projections push down into its scan.  Without a checkpoint folder the rows
    are persisted instead; a lost executor then recomputes its partitions from
    the lineage.
    """
    path = run_folder(df.sparkSession, name)
    if path is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class StagingArea:
    """Tables staged for one piece of work and deleted together when it is done.

    Use it as a context manager around work whose result no longer reads the
    staged tables.  Only the folder that the area made for itself is deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_folder(spark, name)
        self.tables: list[DataFrame] = []

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`stage`, in this area's folder."""
        if self.folder is None:
            table = df.persist(StorageLevel.MEMORY_AND_DISK)
        else:
            path = f"{self.folder}/{len(self.tables)}-{name}"
            df.write.mode("errorifexists").parquet(path)
            table = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append(table)
        return table

    def close(self) -> None:
        """Delete the staged tables, or release them where they were persisted."""
        if self.folder is None:
            for table in self.tables:
                table.unpersist()
        elif self.tables:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.tables = []

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()
