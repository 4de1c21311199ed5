"""Finding benchmark items that leaked into documents, also edited copies.

The n-grams of the benchmark are looked up in every document.  Around each hit
the item is aligned with the document, word by word (Smith-Waterman), so that
copies with changed, added or missing words are found too.  How many documents
hold an n-gram does not matter: a passage that leaked often is found each time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import read_table, stored

#: Copies are looked for where so many words in a row are unchanged.
SEED_WORDS = 3
#: Shorter items are too short to tell.
MIN_ITEM_WORDS = 5
#: A copy scores at least this share of what the item scores against itself.
MIN_SCORE = 0.5
PASSAGE_WORDS = 200
#: Size of the part of the benchmark that is sent to all executors at once.
BLOCK_CHARS = 4_000_000
MATCH, MISMATCH, GAP = 2, -1, 1
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def best_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Score of the best local alignment, and where it ends in ``text`` (exclusive)."""
    place = np.arange(len(text) + 1) * GAP
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH), out=new[1:])
        row = np.maximum.accumulate(new + place) - place
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def joined_ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The whole numbers from each begin up to its end (exclusive), one range after the other."""
    sizes = ends - begins
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Block:
    """Some benchmark passages, with an index of their n-grams."""

    def __init__(self, passages: list[tuple[int, list[str]]]):
        self.items = [item for item, _ in passages]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in passages for w in words}))}
        self.passages = [np.array([self.vocabulary[w] for w in words]) for _, words in passages]
        self.words = np.concatenate([np.empty(0, np.int64), *self.passages])
        self.bounds = np.cumsum([0, *map(len, self.passages)])
        grams = [self.grams(p) for p in self.passages]
        self.codes = np.unique(np.concatenate([np.empty(0, np.uint64), *grams]))
        #: For each passage its distinct n-grams, and the first and last place of each.
        self.places = []
        for found in grams:
            own, first = np.unique(np.searchsorted(self.codes, found), return_index=True)
            _, last = np.unique(found[::-1], return_index=True)
            self.places.append((own, first, len(found) - 1 - last))
        held = np.concatenate([np.empty(0, np.int64), *(own for own, _, _ in self.places)])
        sizes = np.array([len(own) for own, _, _ in self.places], dtype=np.int64)
        self.holders = np.repeat(np.arange(len(grams)), sizes)[np.argsort(held, kind="stable")]
        self.holder_bounds = np.cumsum([0, *np.bincount(held, minlength=len(self.codes))])

    @staticmethod
    def grams(ids: np.ndarray) -> np.ndarray:
        """A 64-bit code for the n-gram that starts at each place."""
        count = max(0, len(ids) - SEED_WORDS + 1)
        codes = np.zeros(count, np.uint64)
        with np.errstate(over="ignore"):
            for k in range(SEED_WORDS):
                codes = codes * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + count].astype(np.uint64) + np.uint64(1)
                codes ^= codes >> np.uint64(31)
        return codes

    def hits(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text as word numbers (-1: not in the block), places of known n-grams, and which they are."""
        get = self.vocabulary.get
        ids = np.array([get(w, -1) for w in words_of(text)], dtype=np.int64)
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        starts = np.flatnonzero(unknown[SEED_WORDS:] == unknown[:-SEED_WORDS]) if len(ids) >= SEED_WORDS else []
        if not len(starts) or not len(self.codes):
            return ids, np.empty(0, np.int64), np.empty(0, np.int64)
        codes = self.grams(ids)[starts]
        found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[found] == codes
        return ids, starts[known], found[known]

    def candidates(self, ids: np.ndarray, codes: np.ndarray, min_score: float) -> list[int]:
        """Passages that share an n-gram with the text, and enough words to reach ``min_score``."""
        shared = np.unique(codes)
        near = np.unique(self.holders[joined_ranges(self.holder_bounds[shared], self.holder_bounds[shared + 1])])
        if not len(near):
            return []
        present = np.zeros(len(self.vocabulary), np.int64)
        present[ids[ids >= 0]] = 1
        begins, ends = self.bounds[near], self.bounds[near + 1]
        sizes = ends - begins
        common = np.add.reduceat(present[self.words[joined_ranges(begins, ends)]], np.cumsum(sizes) - sizes)
        return near[common >= min_score * sizes].tolist()

    def copies(self, text: str | None, min_score: float) -> Iterator[tuple[int, float, int, int]]:
        """(item, score, first word, end) of the passages that the text holds a copy of."""
        ids, starts, codes = self.hits(text)
        for k in self.candidates(ids, codes, min_score):
            passage, (own, first, last) = self.passages[k], self.places[k]
            slack, needed = len(passage) // 4 + 2, min_score * MATCH * len(passage)
            at = np.minimum(np.searchsorted(own, codes), len(own) - 1)
            hit = own[at] == codes
            lows = np.maximum(starts[hit] - last[at[hit]] - slack, 0)
            highs = starts[hit] - first[at[hit]] + len(passage) + slack
            order = np.argsort(lows)
            lows, highs = lows[order], np.maximum.accumulate(highs[order])
            apart = np.flatnonzero(lows[1:] > highs[:-1])
            for low, high in zip(lows[[0, *(apart + 1)]].tolist(), highs[[*apart, -1]].tolist()):
                window = ids[low:high]
                if MATCH * np.isin(passage, window).sum() < needed:
                    continue
                score, end = best_alignment(passage, window)
                if score >= needed:
                    _, length = best_alignment(passage[::-1], window[:end][::-1])
                    yield self.items[k], score / (MATCH * len(passage)), low + end - length, low + end


def passages(benchmark: DataFrame) -> DataFrame:
    """(item_id, passage): items in lower case, cut where they are longer than PASSAGE_WORDS."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = words_of(text)
                parts = math.ceil(len(words) / PASSAGE_WORDS)
                rows += [(item, " ".join(words[i * len(words) // parts:(i + 1) * len(words) // parts]))
                         for i in range(parts) if len(words) >= MIN_ITEM_WORDS]
            yield pd.DataFrame(rows, columns=["item_id", "passage"])

    return benchmark.where("item_id is not null").select("item_id", "text").mapInPandas(
        cut, "item_id long, passage string").distinct()


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Which documents hold a copy of which benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns
    (doc_id, item_id, score, first_word, end_word), one row for each document
    and item, with the best copy: score is 1 for an exact one, and the words
    are counted over runs of letters and digits.  Items of fewer than
    MIN_ITEM_WORDS words match nothing; of an item longer than PASSAGE_WORDS
    each part is searched on its own.  Null texts hold and
    match nothing; rows without an id are left out.

    The benchmark is searched in blocks of bounded size, each against all
    documents.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    searched = stored(passages(benchmark), "passages")
    chars = searched.agg(F.sum(F.length("passage"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / BLOCK_CHARS))
    found = None
    for number in range(blocks):
        rows = searched.where(F.pmod(F.xxhash64("item_id", "passage"), F.lit(blocks)) == number).collect()
        copies = _search(docs, Block([(r.item_id, r.passage.split()) for r in rows]), min_score)
        found = copies if found is None else found.union(copies)
    best = F.max_by(F.struct("score", "first_word", "end_word"), F.struct("score", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def _search(docs: DataFrame, block: Block, min_score: float) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(doc_id, *copy) for doc_id, text in zip(batch["doc_id"], batch["text"])
                                for copy in block.copies(text, min_score)],
                               columns=["doc_id", "item_id", "score", "first_word", "end_word"])

    return docs.mapInPandas(search, "doc_id long, item_id long, score double, first_word long, end_word long")


def decontamination_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no copy of a benchmark item.

    Every row is searched and kept or dropped by itself, also without a doc_id.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered_rows")
    leaks = leaked_items(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text")),
                         read_table(spark, tables_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies of benchmark items in all documents."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
