"""Packed token ids as matrices, for training code that reads them as they are."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.tokens import SEQUENCE_TOKENS, token_pieces
from shelfscope.session import read_table

#: Text that is packed together in one group.
GROUP_BYTES = 4_000_000
PAD_ID = 0
SCHEMA = ("sequence_id long, ids binary, cu_seqlens array<int>, position_ids binary, "
          "doc_ids array<long>, doc_starts array<long>")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put items, longest first, each into the fullest bin with room for it.

    A segment tree over the amounts of free room counts the bins with each
    amount, so that the least sufficient amount is found by one walk.
    Returns the items of each bin in the order in which they were put there.
    """
    leaves = 1 << capacity.bit_length()
    counts = [0] * (2 * leaves)
    by_room: list[list[int]] = [[] for _ in range(leaves)]
    bins: list[list[int]] = []

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            counts[node] += by
            node //= 2

    def least_room(length: int) -> int | None:
        node = length + leaves
        if counts[node]:
            return length
        while node > 1:
            if node % 2 == 0 and counts[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if counts[2 * node] else 2 * node + 1
                return node - leaves
            node //= 2
        return None

    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        room = least_room(length)
        if room is None:
            room, number = capacity, len(bins)
            bins.append([])
        else:
            number = by_room[room].pop()
            change(room, -1)
        bins[number].append(item)
        if room > length:
            by_room[room - length].append(number)
            change(room - length, 1)
    return bins


def packed_matrices(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, group_bytes: int = GROUP_BYTES,
                    folder: str | None = None) -> DataFrame:
    """Tokenise documents and pack them into rows of ``capacity`` ids.

    Needs columns doc_id and text.  Documents longer than a row are cut, and no
    id is lost; null and empty texts are their end id alone.  One row per
    sequence:

    * ids: ``capacity`` little-endian unsigned 16-bit ids, padded with 0,
    * cu_seqlens: where each piece begins, and where the last one ends,
    * position_ids: as many 16-bit numbers, from 0 again at each piece and in
      the padding,
    * doc_ids, doc_starts: which document each piece is from, and how many of
      its ids come before.

    Repeated rows are packed like others.  Documents are dealt into groups of about ``group_bytes`` of text by a hash
    of the piece, and each group is packed on its own.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / group_bytes))

    def narrow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(ids=[np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in batch["ids"]])

    def matrices(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        pieces, names, starts = group["ids"].tolist(), group["doc_id"].tolist(), group["start"].tolist()
        rows = []
        for number, items in enumerate(best_fit_decreasing(lengths, capacity)):
            ids = b"".join(pieces[i] for i in items)
            sizes = lengths[items]
            rest = capacity - int(sizes.sum())
            positions = np.concatenate([np.arange(n) for n in (*sizes, rest)]).astype("<u2")
            rows.append(((key[0] << 32) + number, ids + np.full(rest, PAD_ID, "<u2").tobytes(),
                         np.concatenate([[0], np.cumsum(sizes)]), positions.tobytes(),
                         [None if names[i] is None else int(names[i]) for i in items], [starts[i] for i in items]))
        return pd.DataFrame(rows, columns=["sequence_id", "ids", "cu_seqlens", "position_ids", "doc_ids", "doc_starts"])

    pieces = token_pieces(docs.withColumn("doc_id", F.col("doc_id").cast("string")), folder, capacity)
    return pieces.mapInPandas(narrow, pieces.schema).withColumn(
        "pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups))
    ).groupBy("pack_group").applyInPandas(matrices, SCHEMA)


def training_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed id matrices with segment lengths and positions."""
    return packed_matrices(read_table(spark, tables_dir, "documents"))
