"""Quality classifier: ordinal regression of graded ratings on hashed words.

One weighted sum per text and ordered thresholds between the grades give the chance of each grade.
The features are sets: the words, the marks that words carry, and how often the text repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import WordHashes

BUCKETS = 1 << 17
#: The model is fitted on so many rated documents at most: those with the smallest hashed ids.
RATED_DOCUMENTS = 10_000
#: Features of fewer rated documents keep the weight zero.
LEAST_DOCUMENTS = 10
LEAST_TAIL = 0.5
_STEPS = 400
_DECAY = 1e-4
_MARKS = regex.compile(rb"[^A-Za-z0-9\x80-\xff.,]+")


def features(text: str | None, known: WordHashes) -> np.ndarray:
    """Sorted buckets of a text's features."""
    words = (text or "").encode().split()
    bare = {w.strip(b".,").lower() for w in set(words)}
    marks = {m for w in set(words) for m in _MARKS.findall(w)}
    share = b"distinct %d" % (10 * len(set(words)) // max(1, len(words)))
    named = [*(_MARKS.sub(b"", w) for w in bare), *(b"mark " + m for m in marks), share,
             b"length %d" % len(words).bit_length()]
    return np.unique(known.of(named) % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class OrdinalModel:
    """Weights of the features and thresholds between neighbouring grades, lowest first."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, rows: np.ndarray, buckets: np.ndarray, count: int) -> np.ndarray:
        """For each text the chance of at most each grade; the last is 1."""
        score = np.bincount(rows, self.weights[buckets], count)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - self.thresholds, -40, 40)))
        return np.hstack([below, np.ones((count, 1))])


def fit(rows: np.ndarray, buckets: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood with weight decay, by Adam over all rows at once."""
    often = np.bincount(buckets, minlength=BUCKETS)[buckets] >= LEAST_DOCUMENTS
    rows, buckets = rows[often], buckets[often]
    levels, count = int(grades.max(initial=1)), len(grades)
    share = np.array([(grades <= g).mean() if count else 0.5 for g in range(levels)]).clip(0.01, 0.99)
    model = OrdinalModel(np.zeros(BUCKETS), np.log(share / (1 - share)))
    values = np.concatenate([model.weights, model.thresholds])
    first, second = np.zeros_like(values), np.zeros_like(values)
    every = np.arange(count)
    for step in range(1, _STEPS + 1 if count else 1):
        padded = np.hstack([np.zeros((count, 1)), model.at_most(rows, buckets, count)])
        low, high = padded[every, grades], padded[every, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        by_weight = np.bincount(buckets, (low + high - 1)[rows], BUCKETS) / count - _DECAY * model.weights
        edge = np.zeros(levels + 2)
        np.add.at(edge, grades + 1, high * (1 - high) / chance / count)
        np.add.at(edge, grades, -low * (1 - low) / chance / count)
        slope = np.concatenate([by_weight, edge[1:-1]])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values += 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        model = OrdinalModel(values[:BUCKETS], np.maximum.accumulate(values[BUCKETS:]))
    return model


def fit_ratings(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text: str = "text") -> OrdinalModel:
    """Fit on the documents that ``ratings`` (id and ``grade``, from 0) covers, RATED_DOCUMENTS at most.

    Of several ratings of one document the lowest counts.  Without any, every text gets an
    even chance of the top grade.
    """
    rated = (
        ratings.where(F.col(id_col).isNotNull() & F.col("grade").isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("id"), "id").limit(RATED_DOCUMENTS)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(F.broadcast(rated), "id")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "grade": batch["grade"], "buckets": [features(t, known) for t in batch["text"]]})

    found = texts.mapInPandas(rows, "id long, grade int, buckets array<int>").toPandas().sort_values("id")
    sizes = found["buckets"].map(len).to_numpy(np.int64)
    buckets = np.concatenate([np.zeros(0, np.int64), *found["buckets"]]).astype(np.int64)
    return fit(np.repeat(np.arange(len(found)), sizes), buckets, found["grade"].to_numpy(np.int64))


def grade_documents(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text: str = "text",
                    least_tail: float = LEAST_TAIL) -> DataFrame:
    """Per document: id, ``expected_grade``, ``tail_probability`` (of the top grade) and ``kept``.

    A null text counts as empty, which has its own features; repeated rows are graded alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            found = [features(t, known) for t in batch["text"]]
            of = np.repeat(np.arange(len(found)), [len(x) for x in found])
            below = sent.value.at_most(of, np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64), len(found))
            tail = 1 - below[:, -2]
            yield pd.DataFrame({"id": batch["id"], "expected_grade": (1 - below).sum(axis=1),
                                "tail_probability": tail, "kept": tail >= least_tail})

    id_type = docs.select(id_col).dtypes[0][1]
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInPandas(
        rows, f"id {id_type}, expected_grade double, tail_probability double, kept boolean").withColumnRenamed("id", id_col)
