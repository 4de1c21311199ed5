"""Removing boilerplate lines that recur across the pages of a host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.simhash import near_duplicates
from shelfscope.session import read_table, stored

#: A line on more than this share of a host's pages is boilerplate,
MAX_SHARE = 0.02
#: if it is on at least so many pages: two may just quote each other.
MIN_PAGES = 3


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """(host, lines): for each host, the keys of the lines on too large a share of its pages.

    Copies of a page, exact or near, count once, so that a page is not taken
    for boilerplate because it was captured often.  The list of a host is short:
    a line in it takes up more than ``max_share`` of the pages.
    """
    pages = docs.where(F.col(host).isNotNull() & F.col("text").isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64("text").alias("page"), "text")
    groups = stored(near_duplicates(pages.select(F.col("page").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("page"), F.col("component_id").alias("group")).distinct(), "page_groups")
    lines = pages.select("host", "page", F.explode(F.transform(F.split("text", "\n"), _line_key)).alias("line"))
    of_pages = stored(lines.where(F.col("line") != _line_key(F.lit(""))).distinct(), "page_lines")
    counts = stored(of_pages.join(groups, "page").select("host", "group", "line").distinct()
                    .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages), "lines")
    totals = stored(pages.select("host", "page").distinct().join(groups, "page").select("host", "group").distinct()
                    .groupBy("host").agg(F.count("*").alias("pages")), "pages")
    return counts.join(totals, "host").where(F.col("n") > max_share * F.col("pages")).groupBy("host").agg(
        F.collect_list("line").alias("lines"))


def without_boilerplate(docs: DataFrame, host: str = "source", max_share: float = MAX_SHARE,
                        min_pages: int = MIN_PAGES) -> DataFrame:
    """Drop the boilerplate lines of each host from its documents.

    Lines are compared without white space at their ends; empty lines stay.
    Documents stay, in all columns, even if nothing of their text is left;
    n_chars, if there, is set to the new length.  A document without a host or
    text is not changed.  Exact and near copies of a document are one page.
    """
    listed = stored(boilerplate_lines(docs, host, max_share, min_pages), "boilerplate")
    joined = docs.alias("d").join(listed.alias("b"), F.col(f"d.{host}") == F.col("b.host"), "left")
    text, lines = F.col("d.text"), F.col("b.lines")
    cleaned = F.when(lines.isNull(), text).otherwise(F.array_join(
        F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(lines, _line_key(line))), "\n"))
    new = {"text": cleaned}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(lines.isNull(), F.col("d.n_chars")).otherwise(
            F.length(cleaned)).cast(docs.schema["n_chars"].dataType)
    return joined.select([new.get(c, F.col(f"d.`{c}`")).alias(c) for c in docs.columns])


def boilerplate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without the boilerplate lines of their source."""
    return without_boilerplate(docs)


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return without_boilerplate(read_table(spark, tables_dir, "documents"))
