"""Flattening nested captures and conforming both sources to one text schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import settings


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Expand struct columns at any depth into ``parent_child`` columns.

    Non-struct columns keep their place; expanded fields follow, in schema
    order.  Arrays and maps pass through untouched.  A name collision raises
    instead of silently shadowing a column.
    """
    plain: list[Column] = []
    expanded: list[Column] = []
    names: list[str] = []

    def walk(path: list[str], dtype: T.DataType, top: bool) -> None:
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                walk(path + [field.name], field.dataType, False)
            return
        expr = F.col(_quote(path[0]))
        for part in path[1:]:
            expr = expr.getField(part)
        name = separator.join(path)
        names.append(name)
        (plain if top else expanded).append(expr.alias(name))

    for field in df.schema.fields:
        walk([field.name], field.dataType, True)
    if len(set(names)) != len(names):
        dupes = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"flattening would repeat column names: {dupes}")
    return df.select(*plain, *expanded)


def explode_ranked(df: DataFrame, array_column: str) -> DataFrame:
    """One row per array element, with 0-based ``<name>_position`` and 1-based ``<name>_rank``.

    A NULL or empty array keeps one row whose element and positions are NULL.
    """
    others = [F.col(_quote(c)) for c in df.columns if c != array_column]
    return (df.select(*others, F.posexplode_outer(F.col(_quote(array_column)))
                      .alias(f"{array_column}_position", array_column))
            .withColumn(f"{array_column}_rank", F.col(f"{array_column}_position") + 1))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns present in the mapping; others keep their names."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def select_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep whichever of the wanted columns exist, in the wanted order."""
    present = set(df.columns)
    return df.select(*[F.col(_quote(c)) for c in columns if c in present])


def flatten_api_pages(pages: DataFrame) -> DataFrame:
    """One row per listed product of each API result page.

    ``page_position`` is the 1-based place in the page's product list; a page
    whose data or product list is NULL or empty yields one row of NULL
    element columns.  Page metadata becomes ``search_term``, ``page``,
    ``date`` and ``run``.
    """
    exploded = pages.select(
        "ingestion_date", "metadata",
        F.posexplode_outer("data.products").alias("_pos", "_item"),
    )
    return exploded.select(
        *[F.col("_item").getField(c).alias(c) for c in settings.API_ELEMENT_FIELDS],
        (F.col("_pos") + 1).cast("int").alias("page_position"),
        F.col("metadata.search_term").alias("search_term"),
        F.col("metadata.page_number").alias("page"),
        F.col("metadata.ingestion_date").alias("date"),
        F.col("metadata.run_timestamp").alias("run"),
        F.col("ingestion_date"),
    )


def conform_to_text(df: DataFrame, source: str,
                    columns: Sequence[str] = settings.LISTING_TEXT_COLUMNS) -> DataFrame:
    """The listing columns as text (integers as digits, booleans as true/false), plus origin."""
    present = set(df.columns)
    cols = [(F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
            for c in columns]
    return df.select(*cols, F.col("ingestion_date").cast("date").alias("ingestion_date"),
                     F.lit(source).alias("source"))


def union_sources(api_listings: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Stack API and CSV listings on one all-text schema, keeping every row and its source."""
    return conform_to_text(api_listings, "api").unionByName(conform_to_text(csv_rows, "csv"))
