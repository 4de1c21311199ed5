"""Document quality from the text and from what is known of its site.

A logistic model gives each document's evidence from its text.  A hierarchical
empirical Bayes estimate gives the share of good documents for every host and
for every path on a host: a path with few documents is drawn towards its host,
and a host with few towards the whole corpus, by as much as the spread between
hosts (or paths) suggests.  The site's share then replaces the corpus-wide
share as the prior of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import read_table, stored

#: Most labelled documents that the text model is fitted on.
FIT_ROWS = 20_000


def features(text: str | None) -> list[float]:
    """Shape of a whole text: letter case, signs, repetition, word length."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, size = max(1, len(words)), max(1, len(data))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum() + counts[128:].sum()
    digits = counts[48:58].sum()
    stops = counts[[ord(c) for c in ".,;:?'\"-()"]].sum()
    signs = counts[33:127].sum() - upper - counts[97:123].sum() - digits - stops
    return [upper / max(1, upper + lower), min(3.0, signs / n), digits / size, min(3.0, stops / n),
            sum(a == b for a, b in zip(words, words[1:])) / n,
            min(30.0, size / n), float(np.log1p(len(words))), float(not words)]


@dataclass
class TextModel:
    """Logistic model of standardised text features; ``prior`` is the good share it was fitted on."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale @ self.weights[1:] + self.weights[0], -30, 30)


def fit(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> TextModel:
    """Fit by Newton's method.  Without labels of both kinds only the prior is left."""
    prior = (good.sum() + 1) / (len(good) + 2)
    weights = np.zeros(rows.shape[1] + 1)
    weights[0] = np.log(prior / (1 - prior))
    if len(set(good.tolist())) < 2:
        return TextModel(np.zeros(rows.shape[1]), np.ones(rows.shape[1]), weights, prior)
    model = TextModel(rows.mean(0), rows.std(0) + 1e-6, weights, prior)
    design = np.column_stack([np.ones(len(rows)), (rows - model.mean) / model.scale])
    penalty = ridge * np.diag([0.0] + [1.0] * rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ model.weights, -30, 30)))
        slope = design.T @ (good - p) - penalty @ model.weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + penalty + 1e-9 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    return model


def fit_on_labels(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> TextModel:
    """Fit on at most ``fit_rows`` labelled documents, drawn by a hash of their id."""
    drawn = labels.where("doc_id is not null and quality in (0, 1)").select(
        "doc_id", F.col("quality").alias("good")).orderBy(F.xxhash64("doc_id"), "good").limit(fit_rows)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(
        measured(F.col("text")).alias("x"), "good").toPandas()
    rows = np.array(found["x"].tolist(), dtype=float).reshape(len(found), len(features("")))
    return fit(rows, found["good"].to_numpy(dtype=float))


def _shrunk(level: DataFrame, parent_rate: str) -> DataFrame:
    """Add ``rate``: each row's good/n drawn towards the parent's rate.

    The prior weighs as much as ``strength`` documents.  That is the method of
    moments: the less the rows differ beyond what chance explains, the more.
    """
    m = F.col(parent_rate)
    spread = level.agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - m) ** 2).alias("seen"),
        F.sum(m * (1 - m)).alias("chance"), F.sum("n").alias("n"),
        F.sum(F.col("n") * m * (1 - m)).alias("within")).first()
    strength = 1e6
    if spread.n and spread.seen > spread.chance:
        strength = min(1e6, max(1.0, spread.within / (spread.seen - spread.chance)))
    return level.withColumn("rate", (F.col("good") + strength * m) / (F.col("n") + strength))


def site_rates(scores: DataFrame) -> DataFrame:
    """(host, path, rate) from (host, path, p), p being a document's chance to be good."""
    paths = stored(scores.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n")), "paths")
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = ((total.good or 0) + 1) / ((total.n or 0) + 2)
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    hosts = stored(_shrunk(hosts.withColumn("overall", F.lit(float(overall))), "overall").select(
        F.col("host").alias("of_host"), F.col("rate").alias("host_rate")), "hosts")
    under = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    return stored(_shrunk(under, "host_rate").select("host", "path", "rate"), "site_rates")


def with_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                 fit_rows: int = FIT_ROWS) -> DataFrame:
    """Add ``quality_score``, the posterior chance that a document is good.

    ``labels`` has doc_id and quality (1 good, 0 bad).  ``host`` and ``path``
    name the columns that place a document on a site; nulls form a site of
    their own.  A null text counts as empty.  All rows and columns are kept,
    except that a column named quality_score is replaced.
    """
    model = fit_on_labels(docs, labels, fit_rows)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        rows = np.array([features(t) for t in texts]).reshape(len(texts), -1)
        return pd.Series(model.log_odds(rows) if len(texts) else [], dtype="float64")

    def chance(log_odds):
        return 1 / (1 + F.exp(-log_odds))

    docs = docs.drop("quality_score")
    rates = site_rates(docs.select(F.col(host).alias("host"), F.col(path).alias("path"),
                                   chance(evidence(F.col("text"))).alias("p")))
    log_prior = F.log(F.col("r.rate") / (1 - F.col("r.rate"))) - float(np.log(model.prior / (1 - model.prior)))
    return docs.alias("d").join(
        rates.alias("r"), F.col(f"d.{host}").eqNullSafe(F.col("r.host"))
        & F.col(f"d.{path}").eqNullSafe(F.col("r.path")), "left").select(
        "d.*", chance(evidence(F.col("d.text")) + F.coalesce(log_prior, F.lit(0.0))).alias("quality_score"))


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are more likely good than bad."""
    scored = with_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.where("quality_score >= 0.5").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    scored = with_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "source", "lang", "quality_score",
                         (F.col("quality_score") >= 0.5).alias("keep"))
