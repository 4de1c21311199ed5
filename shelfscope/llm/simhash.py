"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are found by the
generalised pigeonhole principle.  Correlated bits are put next to each other
and the 64 bits are cut into parts with a threshold each.  If the thresholds t
of the parts satisfy sum(t + 1) = distance + 1, then two fingerprints within
the distance agree up to its threshold in at least one part.  A dynamic
program chooses parts and thresholds with the fewest expected candidates,
which are estimated over all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.session import read_table, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: The ordered bits are cut between groups of these sizes.
GROUPS = (11, 11, 11, 11, 10, 10)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """For each of the 64 bits, in how many of the hashes it is set."""
    places = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    by_byte = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    return (by_byte @ _BYTE_BITS).ravel()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Every shingle counts as often as it occurs; a text with fewer words is one
    shingle.  A null text, or one without words, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())],
                      dtype=np.uint64)
    majority = (2 * bit_counts(hashes) > len(hashes)).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash(F.col("text")).alias("bits"))


@dataclass(frozen=True)
class Part:
    """Some of the bits, and up to how many of them two fingerprints may differ in."""
    bits: tuple[int, ...]
    threshold: int

    def keys(self) -> list[tuple[int, int]]:
        """(kept bits, flipped bit) of the keys two such fingerprints share one of.

        Threshold 0 needs the part as it is; 1, the part with each bit blanked
        in turn; 2, the part itself and with each bit flipped in turn.
        """
        mask = sum(1 << b for b in self.bits)
        if self.threshold == 0:
            return [(mask, 0)]
        if self.threshold == 1:
            return [(mask & ~(1 << b), 0) for b in self.bits]
        return [(mask, 0)] + [(mask, 1 << b) for b in self.bits]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _summed(prints: DataFrame, measure, cells: int) -> np.ndarray:
    """Add up an array that ``measure`` makes from each batch of fingerprints."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            total += measure(batch["bits"].to_numpy().view(np.uint64))
        yield pd.DataFrame({"cell": np.arange(cells), "n": total})

    sums = (prints.select("bits").mapInPandas(partial, "cell int, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(cells)
    out[sums["cell"]] = sums["n"]
    return out


def _bits_of(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def correlated_order(prints: DataFrame) -> list[int]:
    """The 64 bits in an order that puts correlated ones next to each other."""
    def together(values: np.ndarray) -> np.ndarray:
        bits = _bits_of(values).astype(np.float32)
        return np.rint(bits.T @ bits).astype(np.int64).ravel()

    both = _summed(prints, together, 64 * 64).reshape(64, 64)
    n = max(1.0, prints.count())
    share = np.diag(both) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    near = np.abs((both / n - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(near, -1)
    order = [int(np.unravel_index(np.argmax(near), near.shape)[0])]
    while len(order) < 64:
        left = [b for b in range(64) if b not in order]
        order.append(max(left, key=lambda b: near[order[-1], b]))
    return order


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Random-looking 64-bit hashes of 64-bit values."""
    with np.errstate(over="ignore"):
        x = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(32))


def choose_parts(prints: DataFrame, distance: int = MAX_DISTANCE) -> list[Part]:
    """Cut the bits into parts with thresholds so that few candidates are expected.

    The number of pairs that agree in a key follows from the second moment of
    the key's frequencies.  It is estimated for every run of neighbouring
    groups from sums of random signs over all fingerprints.
    """
    order = correlated_order(prints)
    cuts = np.concatenate([[0], np.cumsum(GROUPS)])
    runs = [(i, j) for i in range(len(GROUPS)) for j in range(i + 1, len(GROUPS) + 1)]
    options = [(run, t) for run in runs for t in (0, 1)]
    parts = {(run, t): Part(tuple(order[cuts[run[0]]:cuts[run[1]]]), t) for run in runs for t in (0, 1, 2)}
    keys = [(k, mask) for k, option in enumerate(options) for mask, _ in parts[option].keys()]

    def signs(values: np.ndarray) -> np.ndarray:
        return np.concatenate([2 * bit_counts(_mixed(values & np.uint64(mask), i + 1)) - len(values)
                               for i, (_, mask) in enumerate(keys)])

    moments = np.mean(_summed(prints, signs, 64 * len(keys)).reshape(-1, 64) ** 2, axis=1)
    n = prints.count()
    cost = {(run, 2): float(n * len(parts[run, 2].keys())) if run == (0, len(GROUPS)) else np.inf
            for run in runs}
    for option in options:
        cost[option] = float(n * len(parts[option].keys()))
    for (k, _), moment in zip(keys, moments):
        cost[options[k]] += max(0.0, moment - n) / 2

    # best[i][units]: cheapest cover of the groups from i on that uses up sum(t + 1) = units.
    best = {len(GROUPS): {0: (0.0, [])}}
    for i in reversed(range(len(GROUPS))):
        best[i] = dict(best[i + 1])
        for j in range(i + 1, len(GROUPS) + 1):
            for t in (0, 1, 2):
                for units, (so_far, chosen) in best[j].items():
                    total = so_far + cost[(i, j), t]
                    if units + t + 1 <= distance + 1 and total < best[i].get(units + t + 1, (np.inf,))[0]:
                        best[i][units + t + 1] = (total, [parts[(i, j), t], *chosen])
    return best[0][distance + 1][1]


def near_links(prints: DataFrame, parts: list[Part], distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints within the distance.

    ``prints`` has (node, bits).  Fingerprints that share a key are compared
    bit by bit.  If all bits form one part with threshold 2, those that share a
    key lie within distance 2 of each other: at most 65 do, and each is linked
    with the first of them, which connects the same fingerprints as all pairs.
    """
    keys = [(i, mask, flip) for i, (mask, flip) in enumerate(k for p in parts for k in p.keys())]
    ball = parts[0].threshold == 2
    keyed = prints.select("node", "bits", F.explode(F.array(*[
        F.struct(F.lit(0 if ball else i).alias("part"),
                 F.col("bits").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(flip))).alias("value"))
        for i, mask, flip in keys])).alias("key")).select("node", "bits", "key.part", "key.value")
    if ball:
        return keyed.select("node", F.expr("min(node) over (partition by value)").alias("first")).where(
            "node <> first").select(F.col("first").alias("a"), F.col("node").alias("b"))
    other = keyed.select(F.col("node").alias("b"), F.col("bits").alias("other_bits"), "part", "value")
    return keyed.withColumnRenamed("node", "a").join(other, ["part", "value"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= distance)
    ).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Needs columns doc_id and text; others are ignored.  Returns (doc_id, bits,
    component_id) with one row for each row that has a doc_id; component_id is
    the smallest doc_id of the group.  Null and empty texts have fingerprint
    zero and are grouped like others.  Rows that repeat a doc_id with another
    text keep their own fingerprint.  Distances up to 11 bits are possible.
    """
    prints = stored(fingerprints(docs.where("doc_id is not null"), shingle_words), "fingerprints")
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint_classes")
    links = near_links(classes, choose_parts(classes, distance), distance)
    groups = connected_components(links, "a", "b")
    classes = classes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id.

    Documents without a doc_id stay; rows that repeat a doc_id stay or go together.
    """
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
