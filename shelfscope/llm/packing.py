"""First-fit-decreasing packing of document pieces into training sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tokens import SEQUENCE_TOKENS, token_pieces
from shelfscope.session import read_table, stored

GROUP_PIECES = 4096


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items, longest first, each into the first bin with room for it.

    A tournament tree over the bins holds at each node the most room below it,
    so that the first bin with enough room is found by one walk from the root.
    Returns each item's bin and its offset there.
    """
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign every piece a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs a column length with values from 1 to ``capacity``; all
    other columns are kept.  Adds sequence_id and offset; the pieces of a
    sequence follow each other without gaps from offset 0.  Pieces are dealt at
    random into groups of about ``group_pieces`` that are packed on their own,
    so no task grows with the corpus.  The input is read twice: pass a stored
    table.
    """
    groups = max(1, round(pieces.count() / group_pieces))

    def placed(group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        first = group["pack_group"][0].as_py() << 32
        return group.drop(["pack_group"]).append_column("sequence_id", pa.array(first + bins)).append_column(
            "offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    # The place in the stored table deals out rows that are equal in all columns.
    dealt = pieces.withColumn("pack_group", F.pmod(
        F.xxhash64(*pieces.columns, F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(placed, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack documents; one row per piece with a checksum of its ids.

    Needs columns doc_id and text, which may be null; rows that repeat a doc_id
    are packed like others.  Only lengths and checksums are shuffled.  The ids
    themselves follow from ``token_pieces``, by doc_id and start.
    """
    pieces = token_pieces(docs, capacity=capacity).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(pieces, "pieces"), capacity)


def pack_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus as packed sequences; see ``packed_documents``."""
    return packed_documents(docs)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
