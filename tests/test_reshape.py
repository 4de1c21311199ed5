"""Generic nested-data helpers on made-up nested rows."""

import pytest
from pyspark.sql import types as T

from shelfscope.operators import reshape
from shelfscope.sources import tables


def nested(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("meta", T.StructType([
            T.StructField("term", T.StringType()),
            T.StructField("deep", T.StructType([T.StructField("x", T.IntegerType())]))])),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("props", T.MapType(T.StringType(), T.StringType())),
    ])
    rows = [(1, {"term": "a", "deep": {"x": 5}}, ["p", "q"], {"k": "v"}),
            (2, None, [], None),
            (3, {"term": None, "deep": None}, None, {})]
    return spark.createDataFrame(rows, schema)


def test_flatten_structs_any_depth(spark):
    flat = reshape.flatten_structs(nested(spark))
    assert flat.columns == ["id", "tags", "props", "meta_term", "meta_deep_x"]
    got = {r.id: (r.meta_term, r.meta_deep_x) for r in flat.collect()}
    assert got == {1: ("a", 5), 2: (None, None), 3: (None, None)}


def test_flatten_rejects_collisions(spark):
    df = spark.createDataFrame([(1, {"b": 2})], "a_b long, a struct<b: long>")
    with pytest.raises(ValueError):
        reshape.flatten_structs(df)


def test_explode_ranked_keeps_empty_arrays(spark):
    out = reshape.explode_ranked(nested(spark).select("id", "tags"), "tags")
    got = sorted((r.id, r.tags, r.tags_position, r.tags_rank) for r in out.collect())
    assert got == [(1, "p", 0, 1), (1, "q", 1, 2), (2, None, None, None), (3, None, None, None)]


def test_rename_and_select_present(spark):
    df = spark.createDataFrame([(1, "x")], "a long, b string")
    renamed = reshape.rename_columns(df, {"b": "c", "missing": "z"})
    assert renamed.columns == ["a", "c"]
    assert reshape.select_present(renamed, ["c", "nope", "a"]).columns == ["c", "a"]


def test_unknown_write_format_fails(spark, tmp_path):
    df = spark.range(3)
    with pytest.raises(Exception):
        tables.write_batch(df, str(tmp_path / "t"), "b1", fmt="no-such-format")
