"""Stored tables on Parquet: appends, batch-idempotent writes, replacements, exports.

There is no table format with transactions here, so every write that may be
retried is made idempotent by naming its batch: the batch id is a partition
column and the write replaces only that batch's partitions (dynamic
partition overwrite).  A retry after a crash replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "load_batch"
#: Stored tables are written once and read by many loads: a quarter smaller than with Spark's default codec.
COMPRESSION = "zstd"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to a path or a pattern of paths, in whatever store Spark reaches it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    return found is not None and len(found) > 0


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table read back with its declared schema; empty if nothing was written."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A batch-partitioned stored table with its batch column, or None if never written.

    With its declared schema no file has to be opened to plan the read.
    """
    if not exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.StringType())]))
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None


def balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows by the output partition columns before a partitioned write.

    Without it every task writes one file per partition value it holds, so a
    table partitioned by day gets tasks x days small files.  The rebalance
    hint lets adaptive execution split oversized days and merge small ones,
    giving evenly sized files without skewed tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def _observed(df: DataFrame, max_columns: Sequence[str]) -> tuple[DataFrame, Observation]:
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.max(c).alias(f"max_{c}") for c in max_columns]
    return df.observe(obs, *metrics), obs


def append_observed(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    max_columns: Sequence[str] = ()) -> dict:
    """Append rows and return their count and maxima, measured by the write itself."""
    observed, obs = _observed(balanced(df, partition_by), max_columns)
    writer = observed.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return dict(obs.get)


def write_batch(df: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = (),
                max_columns: Sequence[str] = (), fmt: str = "parquet", placed: bool = False) -> dict:
    """Write one named batch, replacing any earlier attempt of the same batch.

    The batch id becomes the innermost partition column, and dynamic partition
    overwrite replaces only the partitions this batch writes, so a retry
    neither duplicates rows nor touches other batches.  ``placed`` is as for
    ``replace_batch``.
    """
    batch = df.withColumn(BATCH_COLUMN, F.lit(batch_id))
    observed, obs = _observed(batch if placed else balanced(batch, list(partition_by)), max_columns)
    (observed.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", COMPRESSION)
     .partitionBy(*partition_by, BATCH_COLUMN).save(path))
    return dict(obs.get)


def replace_batch(df: DataFrame, path: str, batch_id: str, partition_by: Sequence[str] = (),
                  max_columns: Sequence[str] = (), placed: bool = False) -> dict:
    """Write one named batch into a folder of its own, in place of any earlier attempt.

    A retry that puts rows into other partitions than the attempt before it
    leaves nothing of that attempt behind.  ``placed`` rows already lie so that
    few tasks hold rows of the same partition, and are not shuffled again.
    """
    observed, obs = _observed(df if placed else balanced(df, list(partition_by)), max_columns)
    (observed.write.mode("overwrite").option("compression", COMPRESSION).partitionBy(*partition_by)
     .parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"))
    return dict(obs.get)


def replace_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a table's rows (and files) with the given rows."""
    writer = balanced(df, partition_by).write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], placed: bool = False) -> None:
    """Replace only the partitions present in the rows; other partitions stay.

    ``placed`` is as for ``replace_batch``.
    """
    ((df if placed else balanced(df, partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(*partition_by).parquet(path))


def export_parquet(df: DataFrame, export_root: str, batch_name: str) -> tuple[str, list[str]]:
    """Write rows as Parquet into ``export_root/batch=<name>`` and list the data files.

    Exporting the same batch again replaces that folder's contents only.
    """
    folder = f"{export_root.rstrip('/')}/batch={batch_name}"
    df.write.mode("overwrite").parquet(folder)
    files = df.sparkSession.read.parquet(folder).inputFiles()
    return folder, sorted(files)
