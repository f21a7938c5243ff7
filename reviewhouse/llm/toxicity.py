"""Toxicity scores by weak supervision.

1. Voters are found, not listed: words and word beginnings that mark toxic texts in the labelled
   documents, plus fixed shape patterns. A candidate counts by how many different neighbours it has, so the
   vocabulary of one text and its copies makes no voter.
2. A generative label model estimates each voter's accuracy and which voters repeat each other, and gives
   every training text a posterior label. The given label takes part as one more voter that may err.
3. A linear classifier on which voters react is fitted to the posterior labels.

Voters are sought in at most ``label_rows`` labelled texts; the two models are fitted on at most ``fit_rows``
of them. Scoring reads every text whole.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.tables import read_table, stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
SHAPES = {"(shouting)": re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}"), "(exclaiming)": re.compile(r"!{3,}")}


@dataclass
class ToxicityModel:
    """Voters with their position, and the linear classifier over them."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        hits = votes(text or "", self.voters, len(self.weights))
        return float(1 / (1 + np.exp(-np.clip((hits > 0) @ self.weights + self.bias, -30, 30))))


def spellings(word: str) -> list[str]:
    """A word and its beginnings, written with a final ``*``."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) > n]]


def votes(text: str, voters: dict[str, int], size: int) -> np.ndarray:
    """Number of words (or shape patterns) of ``text`` that each voter reacts to."""
    hits = np.zeros(size)
    if not voters:
        return hits
    words = Counter(WORD.findall(text.lower()))
    for word, n in words.items():
        for spelling in spellings(word):
            if spelling in voters:
                hits[voters[spelling]] += n
    for name, pattern in SHAPES.items():
        if name in voters and pattern.search(text):
            hits[voters[name]] += 1
    return hits


def find_voters(rows: DataFrame, min_contexts: int) -> list[str]:
    """Spellings over-represented in toxic rows of (text, toxic), by a G-test that allows for the number tried.

    A spelling in exactly the texts of one of its beginnings repeats it and is left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update({s for w in set(WORD.findall(text.lower())) for s in spellings(w)})
            both = list(seen[0] | seen[1])
            yield pd.DataFrame({"term": both, "clean": [seen[0][t] for t in both], "toxic": [seen[1][t] for t in both]})

    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return []
    share = toxic / (clean + toxic)
    found = F.col("toxic") + F.col("clean")
    gain = 2 * (F.col("toxic") * F.log(F.col("toxic") / found / share)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / found / (1 - share))).otherwise(0))
    likely = (
        rows.mapInPandas(count, "term string, clean bigint, toxic bigint")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= min_contexts) & (F.col("toxic") / found > (1 + share) / 2))
        .withColumn("gain", gain).where(F.col("gain") > 25)
    )
    likely = {r.term: r for r in likely.collect()}
    gains = {t: r.gain for t, r in likely.items()}

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = set()
            for text in batch["text"]:
                words = WORD.findall(text.lower())
                for before, word in zip(["", *words], words):
                    pairs.update((s, zlib.crc32(before.encode())) for s in spellings(word) if s in gains)
            yield pd.DataFrame(list(pairs), columns=["term", "before"])

    contexts = (
        rows.where(F.col("toxic") == 1).mapInPandas(neighbours, "term string, before bigint")
        .groupBy("term").agg(F.count_distinct("before").alias("n")).where(F.col("n") >= min_contexts).collect()
    )
    texts = {r.term: (likely[r.term].clean, likely[r.term].toxic) for r in contexts}
    own = [t for t, n in texts.items() if all(texts.get(b) != n for b in spellings(t.rstrip("*"))[1:])]
    return sorted(own, key=lambda t: (-gains[t], t))


def label_model(fired: np.ndarray, given: np.ndarray, rounds: int = 25) -> tuple[np.ndarray, np.ndarray]:
    """(posterior label of each row, within-class correlation of the voters).

    Expectation maximisation of a two-class model in which voters react independently given the true label, each
    with its own rate per class. A voter that doesn't react abstains; that none reacts is a vote of its own, and
    so is either ``given`` label.
    """
    ballots = np.column_stack([given, 1 - given, ~fired.any(axis=1), fired]).astype(float)
    posterior = np.clip(given.astype(float), 0.05, 0.95)
    for _ in range(rounds):
        rates = np.stack([(w @ ballots + 0.5) / (w.sum() + 1) for w in (1 - posterior, posterior)])
        prior = (posterior.sum() + 0.5) / (len(posterior) + 1)
        odds = np.log(prior / (1 - prior)) + ballots @ np.log(rates[1] / rates[0])
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    expected = np.outer(1 - posterior, rates[0, 3:]) + np.outer(posterior, rates[1, 3:])
    rest = fired - expected
    spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
    return posterior, (rest.T @ rest) / np.outer(spread, spread)


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights and final bias of a logistic regression on soft labels (Newton steps)."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([ridge] * features.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (target - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_toxicity(rows: DataFrame, fit_rows: int = 20_000, min_contexts: int = 5) -> ToxicityModel:
    """Fit on ``rows`` (text, toxic). Rows without a 0/1 label are skipped; equal texts count once.

    Without examples of both labels, or without voters, every text gets the share of toxic rows as its score.
    """
    rows = stored(rows.where(F.col("toxic").isin(0, 1)).select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
            .groupBy(F.md5("text").alias("digest")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")))
    terms = [*find_voters(rows, min_contexts), *SHAPES]
    every = dict(zip(terms, range(len(terms))))

    def cast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "hits": [np.flatnonzero(votes(t, every, len(every))) for t in batch["text"]]})

    sample = rows.orderBy("digest").limit(fit_rows).mapInPandas(cast, "toxic int, hits array<bigint>").toPandas()
    given = sample["toxic"].to_numpy(int)
    if len(terms) == len(SHAPES) or not 0 < given.sum() < len(given):
        share = (given.sum() + 0.5) / (len(given) + 1)
        return ToxicityModel({}, np.zeros(1), float(np.log(share / (1 - share))))
    fired = np.zeros((len(given), len(terms)), bool)
    for row, hits in zip(fired, sample["hits"]):
        row[np.asarray(hits, int)] = True
    _, correlation = label_model(fired, given)
    kept: list[int] = []
    for k in range(len(terms)):  # a voter that repeats a better one loses its vote
        if not (correlation[k, kept] > 0.5).any():
            kept.append(k)
    posterior, _ = label_model(fired[:, kept], given)
    weights = fit_linear(fired[:, kept], posterior)
    return ToxicityModel({terms[k]: i for i, k in enumerate(kept)}, weights[:-1], float(weights[-1]))


def text_score(model: ToxicityModel) -> F.Column:
    """The score (0 to 1) of column ``text``; a NULL text scores as an empty one."""
    return F.pandas_udf(lambda texts: pd.Series([model.score(t) for t in texts], dtype="float64"), "double")(F.col("text").cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on), in place of columns of these names."""
    return (docs.drop("score", "predicted").withColumn("score", text_score(model))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of the documents whose labels are kept for measuring, never for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def model_for(docs: DataFrame, labels: DataFrame, label_rows: int = 50_000) -> ToxicityModel:
    """The model fitted to those ``docs`` whose ``labels`` (doc_id, toxic) are not held out.

    At most ``label_rows`` labels are used, picked by a hash of their doc_id, so they are small enough to send to every task
    and no unlabelled text is shuffled.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(label_rows))
    return train_toxicity(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted to the labels that are not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = model_for(docs, read_table(spark, source_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; no column changes."""
    return docs.where(text_score(model_for(docs, labels)) < threshold)
