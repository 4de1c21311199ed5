"""Session helpers: time zone, shared work folder, table reads."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    All timestamps are wall-clock UTC without a zone; UTC as the session zone
    keeps any conversion the planner inserts neutral.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder, shared by all executors, in which jobs keep intermediate tables.

    This is ``spark.checkpoint.dir``, or else the checkpoint folder already
    set on the context.  A session on one machine that has neither gets a
    private folder; on a cluster the executors would not see each other's
    files there, so a session without a shared folder is an error.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="shelfscope-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    root = os.path.join(shared_dir(spark), "shelfscope", f"{name}-{uuid.uuid4().hex[:12]}")
    return root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What follows starts from files that every executor can read: it neither
    repeats the work above nor depends on executors that may be lost.
    """
    path = new_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a tables folder, with its declared schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))
