"""Reading captures as they land: JSON result pages and CSV listing rows.

Both sources land under one folder per landing day named
``ingestion_date=YYYY-MM-DD``; the day is read from the folder name as a
partition column, so a filter on it prunes whole folders before any file is
opened.  Schemas are declared, so no inference pass runs.
"""

from __future__ import annotations

import csv
import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import schemas
from shelfscope.operators import reshape

BROKEN_LINE = "broken_line"
PAGE_LINE_SCHEMA = schemas.struct(*[(f.name, f.dataType) for f in schemas.SEARCH_PAGE_LINE.fields],
                                  ("ingestion_date", schemas.DATE))
# Header checked against the given names; quotes doubled inside quoted fields;
# only an unquoted empty field is NULL (the null marker is a character that
# never occurs in text), so a quoted empty field stays empty text.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "enforceSchema": "false", "mode": "FAILFAST", "nullValue": "\u0000",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_page_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed JSON line: its page, or its text in ``broken_line`` if it is not one complete object.

    A field of another type than declared is NULL; the rest of its page stays.
    """
    lines = spark.read.text(root)
    if "ingestion_date" not in lines.columns:  # nothing has landed yet
        lines = lines.withColumn("ingestion_date", F.lit(None).cast("date"))
    # Put into an array, a line is one value; with a second value behind it there are two.  Both only hold
    # if the line does not close the array itself.
    alone, followed = (F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit(end))) for end in ("]", ",0]"))
    whole = F.coalesce((alone == 1) & (followed == 2), F.lit(False)) & F.ltrim("value").startswith("{")
    page = F.when(whole, F.from_json("value", schemas.SEARCH_PAGE_LINE))
    return lines.select("ingestion_date", page.alias("page"), F.when(~whole, F.col("value")).alias(BROKEN_LINE)).select(
        "ingestion_date", "page.metadata", "page.data", BROKEN_LINE)


def read_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Line-delimited JSON result pages under landing-day folders, as nested rows.

    A line that is not one complete object stops the read; ``read_page_lines``
    sets such lines aside instead.
    """
    stop = F.raise_error(F.concat(F.lit("not one complete JSON object: "), F.left(BROKEN_LINE, F.lit(200))))
    lines = read_page_lines(spark, root)
    return lines.select("ingestion_date", *[
        F.when(F.col(BROKEN_LINE).isNull(), F.col(c)).otherwise(stop).alias(c) for c in ("metadata", "data")])


def csv_headers(spark: SparkSession, root: str, start: dt.date | None = None,
                end: dt.date | None = None) -> dict[tuple[str, ...], list[str]]:
    """The different headers of the CSV files landed between two days, with the files of each."""
    lines = (spark.read.schema("line string, ingestion_date date")
             .options(sep="\u0001", quote="", header="false").csv(root))
    starts = (landed_between(lines, start, end).where("_metadata.file_block_start = 0")
              .select("line", F.col("_metadata.file_path").alias("file"),
                      F.monotonically_increasing_id().alias("place")))
    first = starts.groupBy("file").agg(F.min_by("line", "place").alias("header"))
    files: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file").collect():
        header = tuple(next(csv.reader([row["header"]])))
        files.setdefault(header, []).append(unquote(row["file"]))
    return files


def read_csv_listings(spark: SparkSession, root: str, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """CSV listing rows with quoted fields and embedded newlines, all text.

    Values are matched to columns by the header of their own file, so files
    may differ in the order and number of their columns.  A column that a file
    lacks is NULL and one that is not declared is left out.
    """
    wanted = schemas.LISTING_TEXT.fieldNames()
    out = None
    for header, files in csv_headers(spark, root, start, end).items():
        schema = schemas.struct(*[(name, schemas.S) for name in header], ("ingestion_date", schemas.DATE))
        rows = spark.read.schema(schema).options(**CSV_OPTIONS, basePath=root).csv(files)
        part = rows.select(*[F.col(c) if c in header else F.lit(None).cast("string").alias(c) for c in wanted],
                           "ingestion_date")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], schemas.LISTING_ROWS)
    return landed_between(out, start, end)


def landed_between(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows landed on days from start to end inclusive (a partition filter)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ingestion_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("ingestion_date") <= F.lit(end))
    return df.where(cond)


def read_landed(spark: SparkSession, api_root: str, csv_root: str, start: dt.date | None = None,
                end: dt.date | None = None) -> DataFrame:
    """Both sources conformed to text, only the landing days in range."""
    pages = landed_between(read_api_pages(spark, api_root), start, end)
    rows = read_csv_listings(spark, csv_root, start, end)
    return reshape.union_sources(reshape.flatten_api_pages(pages), rows)
