"""Toxicity by classifier chains.

Categories are predicted one after the other.  Each is a sparse linear model
over the words of a text and their beginnings (so that inflected forms count),
and every later model also gets the probabilities of the categories before it.
While training, those probabilities come from models that haven't seen the row
(out-of-fold), so a later model doesn't trust them more than it should.

Training uses a bounded sample of labelled rows; scoring runs over every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.tables import cut, keep_rows, read

#: Labelled documents that the models are fitted on at most.
TRAINING_DOCS = 8_000
#: Features that a model may use at most.
VOCABULARY = 600
#: Lengths of the word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
FOLDS = 3
CATEGORIES = ("toxic", "toxic_junk")
WORD = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[str]:
    """Words of a text, and beginnings of its words (marked by a trailing ``-``)."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in BEGINNINGS))


def _with_features(labelled: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array([list(text_features(t.as_py())) for t in batch["text"]], pa.list_(pa.string()))], ["row", "features"])

    return labelled.select("row", "text").mapInArrow(of, "row long, features array<string>")


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 5e-5, steps: int = 400) -> LinearModel:
    """Logistic regression with an L1 penalty (accelerated proximal gradient); classes weigh the same."""
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    if y.min() == y.max():
        return LinearModel(np.zeros(x.shape[1]), float(np.log(share / (1 - share))))
    row = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)) / len(y)
    power = np.ones(x.shape[1])
    for _ in range(20):  # largest curvature, for the step size
        power = x.T @ (row * (x @ power))
        size = np.linalg.norm(power)
        power /= size or 1
    step = 3 / (size + row.sum())
    w = before = np.zeros(x.shape[1])
    b = b_before = 0.0
    for i in range(steps):
        ahead = i / (i + 3)
        at, b_at = w + ahead * (w - before), b + ahead * (b - b_before)
        wrong = row * (LinearModel(at, b_at).probability(x) - y)
        before, b_before = w, b
        w = at - step * (x.T @ wrong)
        w = np.sign(w) * np.maximum(np.abs(w) - step * penalty, 0)
        b = b_at - step * wrong.sum()
    return LinearModel(w, float(b))


@dataclass
class Chain:
    """Fitted models of the categories, in order, over one vocabulary."""

    categories: tuple[str, ...]
    vocabulary: dict[str, int]
    models: list[LinearModel]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of every category for every text."""
        width = len(self.vocabulary)
        x = np.zeros((len(texts), width + len(self.models)))
        for i, text in enumerate(texts):
            x[i, [self.vocabulary[f] for f in text_features(text) & self.vocabulary.keys()]] = 1
        for k, model in enumerate(self.models):
            x[:, width + k] = model.probability(x[:, : width + k])
        return x[:, width:]


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> list[LinearModel]:
    """One model per column of ``labels``; each also sees the out-of-fold probabilities of those before."""
    models, fold = [], np.arange(len(x)) % folds
    for k in range(labels.shape[1]):
        y = labels[:, k]
        models.append(fit_linear(x, y))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(x))
            for f in range(folds):
                if (fold == f).any() and (fold != f).any():
                    unseen[fold == f] = fit_linear(x[fold != f], y[fold != f]).probability(x[fold == f])
            x = np.column_stack([x, unseen])
    return models


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, rows: int = TRAINING_DOCS) -> Chain:
    """Fit a chain on at most ``rows`` labelled documents, spread evenly by a hash of the text.

    ``labels`` has doc_id and one 0/1 column per category.  Documents with equal
    text count once; labels that are null are taken as 0.
    """
    wanted = labels.select(F.col("doc_id").alias("_id"), *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in categories])
    # Rows are picked by the hash of their text; only the picked ones then fetch the text itself.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("row")).where("text is not null")
    known = texts.select("doc_id", "row").join(wanted, F.col("doc_id") == F.col("_id"))
    one = known.groupBy("row").agg(F.min(F.struct("_id", *categories)).alias("one"))
    picked = cut(one.orderBy("row").limit(rows).select(F.col("row").alias("_row"), "one.*"))  # at most ``rows`` short rows
    same = (F.col("doc_id") == F.col("_id")) & (F.col("row") == F.col("_row"))
    sample = cut(texts.join(F.broadcast(picked), same).select("text", *categories, "row").dropDuplicates(["row"]))
    features = cut(_with_features(sample, categories))
    size = sample.agg(F.count("*"), F.sum(F.col(categories[0]))).first()
    n, positive = size[0], size[1] or 0
    if not n:
        return Chain(categories, {}, [LinearModel(np.zeros(k), -30.0) for k in range(len(categories))])
    each = features.join(sample.select("row", *categories), "row").select(F.explode("features").alias("feature"), *categories)
    counts = each.groupBy("feature").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).where("n > 1")
    gain = F.abs(F.col(categories[0]) - F.col("n") * (positive / n)) / F.sqrt("n")
    chosen = [r["feature"] for r in counts.orderBy(gain.desc(), "feature").limit(VOCABULARY).collect()]
    vocabulary = {f: i for i, f in enumerate(chosen)}
    held = F.array_intersect("features", F.array(*[F.lit(f) for f in chosen]) if chosen else F.array().cast("array<string>"))
    data = sample.select("row", *categories).join(features.select("row", held.alias("held")), "row").orderBy("row").collect()
    x = np.zeros((len(data), len(vocabulary)))
    for i, r in enumerate(data):
        x[i, [vocabulary[f] for f in r["held"]]] = 1
    return Chain(categories, vocabulary, fit_chain(x, np.array([[r[c] for c in categories] for r in data], float)))


def toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``toxic`` and a probability per category.

    ``toxic`` is true if the first category's probability reaches ``threshold``.
    Null, empty and blank texts have no features and are scored as such.
    Repeated rows give repeated results, an empty table an empty one.  Other
    columns are not read.
    """
    names = [f"p_{c}" for c in chain.categories]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                scores = chain.score(part["text"].to_pylist())
                toxic = pa.array(scores[:, 0] >= threshold)
                yield pa.RecordBatch.from_arrays([part["doc_id"], toxic, *(pa.array(s) for s in scores.T)], ["doc_id", "toxic", *names])

    schema = "doc_id long, toxic boolean, " + ", ".join(f"{n} double" for n in names)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, schema)


def category_labels(labels: DataFrame) -> DataFrame:
    """The chain's categories from the labels table: toxic text, and toxic text of low quality."""
    return labels.select("doc_id", F.col("toxic"), ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int").alias("toxic_junk"))


def _trained(spark: SparkSession, folder: str) -> Chain:
    return train(read(spark, folder, "documents"), category_labels(read(spark, folder, "labels")))


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a chain trained on the labels table."""
    return toxicity(read(spark, folder, "documents"), _trained(spark, folder))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the toxic documents."""
    return keep_rows(docs, toxicity(docs, _trained(spark, folder)).where("toxic"), "left_anti")
