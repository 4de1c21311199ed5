"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir), works on all documents that the
stage before it kept, and returns a DataFrame; all but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.llm.decontamination import decontamination_stage
from shelfscope.llm.lines import boilerplate_stage
from shelfscope.llm.packing import pack_stage
from shelfscope.llm.quality import quality_stage
from shelfscope.llm.simhash import without_near_duplicates
from shelfscope.session import read_table, stored

STAGES = [
    ("quality", quality_stage),
    ("boilerplate lines", boilerplate_stage),
    ("near duplicates", without_near_duplicates),
    ("decontamination", decontamination_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
