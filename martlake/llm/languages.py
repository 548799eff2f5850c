"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  An n-gram is the product of its
letters' vectors, each permuted by its place (binding), and a text is the sum of
its n-grams (bundling).  Random vectors of this size are almost orthogonal, so
the cosine between a text and the summed texts of a language tells how alike
their n-grams are.  Language prototypes are the only thing that is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.tables import read

#: Components of a vector, letters of an n-gram, and the seed of the letters' vectors.
SIZE, LETTERS, SEED = 2048, 3, 11
#: Documents per language that a prototype is learned from, on average.
TRAINING_DOCUMENTS = 4_000
#: n-gram vectors that a worker remembers.
REMEMBERED = 60_000
#: Documents whose n-grams are summed at once.
TOGETHER = 64
UNKNOWN = "und"
#: A code point in an n-gram takes so many bits.
CODE_BITS = 21


def ngrams(text: str | None, letters: int = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text as numbers, and how often each occurs.

    Letters count in lower case; everything between them is one space.
    """
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    distinct, at = np.unique(codes, return_inverse=True)
    is_letter = np.fromiter((chr(c).isalpha() for c in distinct.tolist()), bool, len(distinct))[at]
    if not is_letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.where(is_letter, codes, 32)[is_letter | np.append(True, is_letter[:-1])]
    grams = np.zeros(max(len(codes) - letters + 1, 0), np.int64)
    for i in range(letters):
        grams = grams << CODE_BITS | codes[i : i + len(grams)]
    return np.unique(grams, return_counts=True)


class Profiles:
    """Makes the vectors of texts, and remembers those of n-grams."""

    def __init__(self, size: int, letters: int) -> None:
        self.size, self.letters = size, letters
        self.forget()

    def forget(self) -> None:
        self.row: dict[int, int] = {}
        self.known = np.zeros((1024, self.size), np.int8)

    def letter(self, code: int) -> np.ndarray:
        return np.random.default_rng((SEED, code)).integers(0, 2, self.size, np.int8) * 2 - 1

    def learn(self, grams: list[int]) -> None:
        codes = {g >> CODE_BITS * i & (1 << CODE_BITS) - 1 for g in grams for i in range(self.letters)}
        vectors = {c: self.letter(c) for c in codes}
        while len(self.row) + len(grams) > len(self.known):
            self.known = np.concatenate([self.known, np.zeros_like(self.known)])
        for gram in grams:
            bound = np.ones(self.size, np.int8)
            for i in range(self.letters):
                bound = bound * np.roll(vectors[gram >> CODE_BITS * i & (1 << CODE_BITS) - 1], i)
            self.known[len(self.row)] = bound
            self.row[gram] = len(self.row)

    def bundle(self, texts: list[str | None]) -> np.ndarray:
        """One vector for each text; zeros for a text without letters."""
        found = [ngrams(t, self.letters) for t in texts]
        grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
        names = grams.tolist()
        if len(self.row) + len(names) > REMEMBERED:
            self.forget()
        self.learn([g for g in names if g not in self.row])
        counts = np.zeros((len(texts), len(names)), np.float32)
        counts[np.repeat(np.arange(len(texts)), [len(g) for g, _ in found]), at] = np.concatenate([n for _, n in found])
        rows, out = np.array([self.row[g] for g in names], np.int64), np.zeros((len(texts), self.size), np.float32)
        for start in range(0, len(rows), 8192):
            out += counts[:, start : start + 8192] @ self.known[rows[start : start + 8192]].astype(np.float32)
        return out


@lru_cache(maxsize=1)
def profiles(size: int, letters: int) -> Profiles:
    return Profiles(size, letters)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length == 0, 1, length)


def _bundles(batch: pa.RecordBatch, size: int, letters: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, len(batch), TOGETHER):
        some = batch.slice(start, TOGETHER)
        yield some, profiles(size, letters).bundle(some["text"].to_pylist())


def prototypes(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, size: int = SIZE, letters: int = LETTERS) -> dict[str, np.ndarray]:
    """A unit vector for each language of ``labelled`` (lang, text).

    About ``documents`` texts of each language are used, picked by a hash of the
    text; every text weighs the same, however long it is.
    """
    sized = labelled.where("lang is not null and text is not null")
    share = F.broadcast(sized.groupBy(F.col("lang").alias("_of")).agg((F.lit(float(documents)) / F.count("*")).alias("_share")))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    picked = sized.join(share, F.col("lang") == F.col("_of")).where(draw < F.col("_share")).select("lang", "text")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for some, vectors in _bundles(batch, size, letters):
                for lang, vector in zip(some["lang"].to_pylist(), _unit(vectors)):
                    total[lang] = total.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))], ["lang", "total"])

    found: dict[str, np.ndarray] = {}
    parts = picked.repartition(16).mapInArrow(sums, "lang string, total array<double>")
    for row in sorted(parts.collect(), key=lambda r: (r["lang"], r["total"])):  # 16 vectors of each language at most
        found[row["lang"]] = found.get(row["lang"], 0) + np.array(row["total"])
    return {lang: _unit(v) for lang, v in found.items() if v.any()}


def languages(docs: DataFrame, known: dict[str, np.ndarray], letters: int = LETTERS) -> DataFrame:
    """The language of every row of ``docs``: doc_id, lang_pred and score.

    The score is the cosine between the text and the nearest prototype, at least 0.
    Null texts and those without a letter are ``und`` with score 0, as is every text
    if no language is known.  Repeated rows give repeated results, an empty table an
    empty one.  Other columns are not read.
    """
    names = sorted(known)
    vectors = np.array([known[n] for n in names], np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, bundled in _bundles(batch, vectors.shape[-1], letters):
                cosine = _unit(bundled) @ vectors.T
                best = cosine.argmax(axis=1)
                score = np.clip(cosine[np.arange(len(best)), best].astype(np.float64), 0, 1)
                said = [names[i] if any_ else UNKNOWN for i, any_ in zip(best, bundled.any(axis=1))]
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(said, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if not names:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of them, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def documents_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole documents table, learned from three quarters of it."""
    docs = read(spark, folder, "documents")
    known = prototypes(docs.where(~held_out()))
    return languages(docs, known).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
