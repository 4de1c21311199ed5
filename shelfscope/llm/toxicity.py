"""Toxicity of documents, by a word model that ignores which group is mentioned.

A sparse logistic model is fitted on labelled texts.  For every labelled text
that names a group of people, the name is swapped for that of another group
and for a neutral word; the model is penalised for the change of its score.
So it learns from insults and not from the groups that they are aimed at.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import read_table

#: Most labelled documents that the model is fitted on.
FIT_ROWS = 10_000
MAX_WORDS = 1000
MIN_DOCUMENTS = 5
#: Names of groups of people that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class WordModel:
    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.weights.__getitem__, words_of(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def telling_words(texts: list[set[str]], toxic: np.ndarray, count: int) -> list[str]:
    """The words whose presence says most about the label, and all identity terms seen."""
    seen: dict[str, list[int]] = {}
    for words, label in zip(texts, toxic.astype(int).tolist()):
        for word in words:
            seen.setdefault(word, [0, 0])[label] += 1
    totals = np.bincount(toxic.astype(int), minlength=2) + 1.0
    names = [w for w, n in seen.items() if sum(n) >= MIN_DOCUMENTS]
    counts = np.array([seen[w] for w in names], dtype=float).reshape(-1, 2)
    gain = np.abs(np.diff(np.log((counts + 0.5) / totals), axis=1).ravel()) * np.sqrt(counts.sum(1))
    best = sorted(zip(-gain, names))[:count]
    return sorted({w for _, w in best} | {w for group in IDENTITY_TERMS for w in group if w in seen})


def swaps(texts: list[set[str]], words: list[str]) -> np.ndarray:
    """Sum of d'd over all swaps, d being how a swap changes the words of a text.

    A swap puts another term of its group in place of a term, or a neutral word
    that the model has no weight for.
    """
    index = {w: i for i, w in enumerate(words)}
    total = np.zeros((len(words), len(words)))
    for text in texts:
        for group in IDENTITY_TERMS:
            for term in text.intersection(group) & index.keys():
                for other in (None, *(t for t in group if t not in text)):
                    change = [(index[term], -1.0)] + [(index[t], 1.0) for t in (other,) if t in index]
                    for i, x in change:
                        for j, y in change:
                            total[i, j] += x * y
    return total


def fit(texts: list[set[str]], toxic: np.ndarray, fairness: float = 10.0, sparsity: float = 1e-5,
        steps: int = 400) -> WordModel:
    """Fit by accelerated proximal gradient steps with an L1 penalty on the weights.

    ``fairness`` weighs the squared change of score over all swaps, per text.
    Without labels of both kinds every text gets the share of toxic labels.
    """
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    if len(set(toxic.tolist())) < 2:
        return WordModel(float(np.log(share / (1 - share))), {})
    words = telling_words(texts, toxic, MAX_WORDS)
    index = {w: i for i, w in enumerate(words)}
    present = np.zeros((len(texts), len(words)), np.float32)
    for row, text in enumerate(texts):
        present[row, [index[w] for w in text & index.keys()]] = 1
    swapped = fairness * swaps(texts, words) / len(texts)
    balance = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())).astype(np.float32)

    probe = np.ones(len(words))
    for _ in range(20):
        spread = present @ probe.astype(np.float32)
        probe = present.T @ (balance * spread) / len(texts) / 4 + 2 * swapped @ probe
        largest = np.linalg.norm(probe)
        probe = probe / max(largest, 1e-12)
    rate = 1 / (1.1 * largest + 0.5)
    weights, bias = np.zeros(len(words)), 0.0
    ahead, ahead_bias, momentum = weights, bias, 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(present @ ahead.astype(np.float32) + ahead_bias, -30, 30)))
        error = (balance * (p - toxic)).astype(np.float32)
        new = ahead - rate * (present.T @ error / len(texts) + 2 * swapped @ ahead)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
        new_bias = ahead_bias - rate * error.mean()
        later = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        push = (momentum - 1) / later
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias, momentum = new, new_bias, later
    return WordModel(float(bias), {w: float(x) for w, x in zip(words, weights) if x})


def fit_on_labels(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> WordModel:
    """Fit on at most ``fit_rows`` labelled documents, drawn by a hash of their id."""
    drawn = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "toxic").limit(fit_rows)

    @F.pandas_udf("string")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([" ".join(sorted(words_of(t))) for t in texts], dtype=object)

    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        distinct_words(F.col("text")).alias("words"), "toxic").distinct().toPandas()
    shared: dict[str, str] = {}
    texts = [{shared.setdefault(w, w) for w in words.split()} for words in found["words"]]
    return fit(texts, found["toxic"].to_numpy(dtype=float))


def with_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to all documents; null and empty texts get the model's base score."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", scored(F.col("text")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels.

    The documents whose id has a checksum divisible by five are held out.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_on_labels(docs, labels.where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
