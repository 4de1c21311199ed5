"""Continuously maintained keyword daily report over a stream of reporting rows.

The batch aggregate is reused unchanged as a streaming aggregation: Spark
keeps the per-(date, term) partial sums and counts in its state store, and
update mode emits only the groups a micro-batch changed.  Each emitted group
is written under the micro-batch id (replayed micro-batches replace their own
output), and the report is the latest emitted version of every group.  No
watermark is set, so late rows update their date however late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope import schemas
from shelfscope.operators import metrics
from shelfscope.sources import tables


def start(spark: SparkSession, reporting_root: str, output: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schemas.REPORTING)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    report = metrics.keyword_visibility_daily(reader.parquet(reporting_root))

    def emit(batch: DataFrame, epoch_id: int) -> None:
        tables.write_batch(batch, output, f"{epoch_id:012d}")

    writer = (report.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """The latest emitted version of each (date, term) group."""
    versions = tables.read_batches(spark, output)
    if versions is None:
        return spark.createDataFrame([], schemas.KEYWORD_DAILY)
    latest = Window.partitionBy("date", "search_term").orderBy(F.col(tables.BATCH_COLUMN).desc())
    return (versions.withColumn("_v", F.row_number().over(latest)).where(F.col("_v") == 1)
            .select(*metrics.KEYWORD_DAILY_COLUMNS))
