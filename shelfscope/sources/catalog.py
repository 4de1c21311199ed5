"""Named tables: declaring them, and keeping their partitions in step with what loads have stored.

The tables of a deployment lie in the folders that its loads write to.  Loads
write batch by batch, so most tables are partitioned by ``load_batch`` first.
Only registered partitions can be read by name; a load registers its own once it
is complete and logged.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope import schemas
from shelfscope.sources.tables import BATCH_COLUMN

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Partitions that one statement registers or removes.
STATEMENT_PARTITIONS = 500


def table_declarations() -> list[tuple[str, str, T.StructType, list[str]]]:
    """(layer, table, schema, partition columns) of silver, dimensions, fact and ledgers, in order."""
    return [
        ("silver", "silver_products", schemas.SILVER, ["date"]),
        ("gold", "dim_product", schemas.PRODUCT_VERSIONS, []),
        ("gold", "dim_search_term", schemas.DIM_SEARCH_TERM, []),
        ("gold", "dim_date", schemas.DIM_DATE, []),
        ("gold", "dim_badge_flags", schemas.DIM_BADGE, []),
        ("gold", "dim_currency_rate", schemas.DIM_CURRENCY, []),
        ("gold", "fact_product_snapshot", schemas.FACT, ["snapshot_date"]),
        ("silver", "silver_ledger", schemas.LOAD_LEDGER, []),
        ("gold", "gold_ledger", schemas.LOAD_LEDGER, []),
    ]


def report_declarations() -> list[tuple[str, str, T.StructType, list[str]]]:
    """The same of the reporting rows and the daily reports."""
    return [
        ("gold", "product_visibility_daily", schemas.REPORTING, ["date"]),
        ("gold", "agg_keyword_visibility_daily", schemas.KEYWORD_DAILY, ["date"]),
        ("gold", "agg_badge_performance_daily", schemas.BADGE_DAILY, ["date"]),
    ]


#: Partition columns that loads add in front of the declared ones.
STORAGE_COLUMNS = {
    "silver_products": [BATCH_COLUMN], "dim_product": [BATCH_COLUMN, "state"], "dim_search_term": [BATCH_COLUMN],
    "fact_product_snapshot": [BATCH_COLUMN], "product_visibility_daily": [BATCH_COLUMN],
}
#: A partition as (column, value) pairs.
Partition = tuple[tuple[str, str], ...]
LAYERS = {table: layer for layer, table, _, _ in table_declarations() + report_declarations()}


@dataclass(frozen=True)
class Namespaces:
    """The two namespaces of a deployment's tables, and the folder that holds them."""
    silver: str
    gold: str
    root: str

    @staticmethod
    def unique(root: str) -> "Namespaces":
        tag = uuid.uuid4().hex[:8]
        return Namespaces(f"silver_{tag}", f"gold_{tag}", root)

    def name(self, table: str) -> str:
        return f"`{self.silver if LAYERS[table] == 'silver' else self.gold}`.`{table}`"

    def location(self, table: str) -> str:
        folder = f"ledger/ledger={LAYERS[table]}" if table.endswith("_ledger") else table
        return os.path.join(self.root, folder)


def declare(spark: SparkSession, names: Namespaces) -> None:
    """Create the namespaces and tables that do not exist yet; existing ones keep their rows."""
    for layer, namespace in (("silver", names.silver), ("gold", names.gold)):
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{os.path.join(names.root, layer)}'")
    for _, table, schema, parts in table_declarations() + report_declarations():
        extra = STORAGE_COLUMNS.get(table, [])
        columns = ", ".join([schemas.ddl(schema), *[f"`{c}` string" for c in extra]])
        part = f" PARTITIONED BY ({', '.join(extra + parts)})" if extra + parts else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {names.name(table)} ({columns}) "
                  f"USING parquet{part} LOCATION '{names.location(table)}'")


def partition_columns(table: str) -> list[str]:
    """The columns that a table's folders are named by, outermost first."""
    declared = {t: parts for _, t, _, parts in table_declarations() + report_declarations()}
    return STORAGE_COLUMNS.get(table, []) + declared[table]


def stored_partitions(rows: DataFrame, columns: list[str]) -> set[Partition]:
    """The partitions that the files of a stored table lie in, from the names of their folders."""
    return {_partition(folder, columns) for folder in {os.path.dirname(f) for f in rows.inputFiles()}}


def _partition(path: str, columns: list[str]) -> Partition:
    values = dict(x.split("=", 1) for x in path.split("/") if "=" in x)
    return tuple((c, unquote(values[c])) for c in columns)


def register(spark: SparkSession, names: Namespaces, name: str, wanted: set[Partition]) -> None:
    """Make a named table consist of exactly the wanted partitions; no file is moved or removed."""
    table, columns = names.name(name), partition_columns(name)
    known = {_partition(r["partition"], columns) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for action, parts in (("ADD IF NOT EXISTS", wanted - known), ("DROP IF EXISTS", known - wanted)):
        listed = [", ".join(f"`{k}` = " + ("null" if v == NO_VALUE else f"'{v}'") for k, v in part)
                  for part in sorted(parts)]
        for i in range(0, len(listed), STATEMENT_PARTITIONS):
            separator = " " if action.startswith("ADD") else ", "
            spark.sql(f"ALTER TABLE {table} {action} "
                      + separator.join(f"PARTITION ({p})" for p in listed[i:i + STATEMENT_PARTITIONS]))
    spark.catalog.refreshTable(table)


def load_ledgers(spark: SparkSession, names: Namespaces, ledger_rows: DataFrame) -> None:
    """Append earlier ledger rows to the ledger of their layer."""
    for layer, table in (("silver", "silver_ledger"), ("gold", "gold_ledger")):
        rows = ledger_rows.where(F.col("layer") == F.lit(layer))
        rows.select(*[f.name for f in schemas.LOAD_LEDGER.fields]).write.insertInto(names.name(table))


def type_name(dtype: T.DataType) -> str:
    return "timestamp" if isinstance(dtype, T.TimestampNTZType) else dtype.simpleString()


def describe(spark: SparkSession, names: Namespaces) -> DataFrame:
    """One row per declared column: table, 1-based ordinal, name, type, partition flag.

    Types are those the catalog has stored.  A table that was not created, or
    created without a declared column, fails here.  The columns that loads add
    for their batches are not declared ones.
    """
    out = []
    for _, table, schema, _ in table_declarations():
        stored = {c.name: c for c in spark.catalog.listColumns(names.name(table))}
        types = {f.name: type_name(f.dataType) for f in spark.table(names.name(table)).schema}
        for i, name in enumerate(schema.fieldNames(), start=1):
            if name not in stored:
                raise ValueError(f"{names.name(table)} lacks column {name}")
            out.append((table, i, name, types[name], bool(stored[name].isPartition)))
    return spark.createDataFrame(out, "table_name string, ordinal int, column_name string, "
                                      "data_type string, is_partition boolean")


def row_counts(spark: SparkSession, names: Namespaces) -> DataFrame:
    """(table_name, row_count) of every declared table, read by name."""
    counts = [spark.table(names.name(table)).agg(F.lit(table).alias("table_name"), F.count("*").alias("row_count"))
              for _, table, _, _ in table_declarations() + report_declarations()]
    first, *others = counts
    for other in others:
        first = first.unionByName(other)
    return first
