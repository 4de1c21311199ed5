"""Continuous silver: ingest capture files as they land, as one stream over both sources.

A capture (term and run) may arrive in pieces: pages on different landing
days or in both sources.  Deduplication and ranking need the whole capture,
so each micro-batch

1. appends its conformed raw rows to a raw store partitioned by run day and
   capture bucket (a hash of term and run), under a partition named after the
   micro-batch id, so a replayed micro-batch replaces its own rows;
2. re-derives silver only for the (run day, bucket) partitions it touched,
   reading only those partition folders of the raw store, and replaces
   exactly those partitions of the silver store (dynamic partition overwrite).

A late page therefore updates its capture's survivors and ranks, nothing is
lost or doubled on restart (the stream checkpoint and the idempotent writes
cover a micro-batch that was interrupted), and the work per micro-batch grows
with the captures it touches, not with the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope import schemas
from shelfscope.functions import parsing
from shelfscope.operators import cleaning, listings, reshape
from shelfscope.sources import captures, tables

BUCKET = "capture_bucket"
RUN_DAY = "capture_day"


def capture_partition(buckets: int) -> list[Column]:
    run = parsing.parse_run_timestamp("run")
    return [F.to_date(run).alias(RUN_DAY),
            F.pmod(F.xxhash64(F.col("search_term"), run), F.lit(buckets)).cast("int").alias(BUCKET)]


def raw_stream(spark: SparkSession, api_root: str, csv_root: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Both landing folders as one stream of conformed text rows."""
    opts = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    pages = (spark.readStream.schema(captures.PAGE_LINE_SCHEMA).options(**opts).json(api_root))
    rows = (spark.readStream.schema(schemas.LISTING_ROWS).options(**captures.CSV_OPTIONS)
            .options(**opts).csv(csv_root))
    return reshape.union_sources(reshape.flatten_api_pages(pages), rows)


def _partition_dir(root: str, day, bucket: int) -> str:
    day_text = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
    return f"{root}/{RUN_DAY}={day_text}/{BUCKET}={bucket}"


def process_batch(raw_path: str, silver_path: str, buckets: int):
    """The foreachBatch function maintaining the raw and silver stores.

    Only the partitions a micro-batch touches are listed and read, so the cost
    of a micro-batch does not grow with the stored history.
    """

    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        staged = batch.select("*", *capture_partition(buckets)).persist()
        try:
            touched = staged.select(RUN_DAY, BUCKET).distinct().collect()
            # A landed file holds captures of few days, so its task writes few partitions.
            tables.write_batch(staged, raw_path, f"{epoch_id:012d}", partition_by=[RUN_DAY, BUCKET], placed=True)
        finally:
            staged.unpersist()
        if not touched:
            return
        dirs = [_partition_dir(raw_path, k[RUN_DAY], k[BUCKET]) for k in touched]
        scope = spark.read.option("basePath", raw_path).parquet(*dirs)
        rows = scope.select(*schemas.SOURCE_UNION.fieldNames(), RUN_DAY, BUCKET)
        clean = cleaning.type_listings(cleaning.drop_keyless(rows)).select(
            *schemas.CLEAN_COLUMNS, RUN_DAY, BUCKET)
        silver = listings.silver_from_clean(clean, by=(RUN_DAY, BUCKET))
        tables.replace_partitions(silver.select(*schemas.SILVER_COLUMNS, RUN_DAY, BUCKET),
                                  silver_path, [RUN_DAY, BUCKET], placed=True)

    return run


def start(spark: SparkSession, api_root: str, csv_root: str, store_root: str, checkpoint: str,
          buckets: int = 16, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; silver lands in ``store_root/silver_products``."""
    writer = (raw_stream(spark, api_root, csv_root, max_files_per_trigger).writeStream
              .foreachBatch(process_batch(f"{store_root}/raw_captures",
                                          f"{store_root}/silver_products", buckets))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_silver(spark: SparkSession, store_root: str) -> DataFrame:
    return tables.read_store(spark, f"{store_root}/silver_products", schemas.SILVER)
