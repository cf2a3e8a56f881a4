"""Ranked lexical search: the best documents for each of a set of texts, with exact whole-number scores.

A document is a vector with an impact for each term, a query one with a weight for each, and the score is their
inner product.  Documents stand in buckets by the length of their vectors, the longest first.  A bucket whose
longest vector can't reach a query's tenth best score is skipped (Cauchy-Schwarz).  Inside, the coordinates of
the query's heaviest terms are multiplied out and the rest is bounded by the lengths that are left.  What
survives is scored again in 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir

BEST = 10
#: Queries that are searched in one turn, and terms of all of them.
QUERIES = 256
TERMS = 8192
#: Documents in a bucket.
BUCKET_ROWS = 1024
#: A query's heaviest terms, whose coordinates are looked at first.
FOCUS_TERMS = 8

_NO_TERM = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_SPACE = bytes.maketrans(_NO_TERM, b" " * len(_NO_TERM))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_TO_SPACE).lower().split()


class Queries(NamedTuple):
    """Texts as columns of weights for the terms that they have."""

    ids: np.ndarray
    #: Number of each term.
    vocabulary: dict[bytes, int]
    counts: np.ndarray


def query_parts(texts: Iterable[tuple[int, str]]) -> Iterator[Queries]:
    """Pairs of id and text, dealt into parts of at most QUERIES texts and, unless it is a single text, TERMS terms."""
    part: list[tuple[int, Counter]] = []
    known: dict[bytes, int] = {}

    def packed() -> Queries:
        counts = np.zeros((len(known), len(part)), np.int64)
        for column, (_, found) in enumerate(part):
            for term, count in found.items():
                counts[known[term], column] = count
        return Queries(np.array([i for i, _ in part], np.int64), known, counts)

    for i, text in texts:
        found = Counter(terms(text))
        if len(part) == QUERIES or (part and len(known.keys() | found.keys()) > TERMS):
            yield packed()
            part, known = [], {}
        for term in found:
            known.setdefault(term, len(known))
        part.append((i, found))
    if part:
        yield packed()


def matched_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text: str) -> DataFrame:
    """Per document: ``id``, ``n`` (its terms) and those of the vocabulary: ``term`` (numbers) and ``tf``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = sent.value
        for batch in batches:
            made = []
            for i, t in zip(batch["id"], batch["text"], strict=True):
                words = terms(t)
                found = Counter(n for n in map(number.get, words) if n is not None)
                made.append((i, len(words), list(found), list(found.values())))
            yield pd.DataFrame(made, columns=["id", "n", "term", "tf"]).astype({"id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(
        rows, "id long, n long, term array<int>, tf array<int>")


def term_weights(documents: int, frequencies: np.ndarray) -> np.ndarray:
    """Weight of each term by the number of documents that have it."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequencies], np.int64)


class _Best:
    """The best documents so far for each of a set of queries."""

    def __init__(self, weights: np.ndarray, most: int):
        self.most = most
        self.weights = weights
        columns = np.arange(weights.shape[1])
        self.terms = [np.flatnonzero(weights[:, c]) for c in columns]
        # The heaviest terms of each query, and what is left of its length without them.
        heavy = np.argsort(-weights, axis=0, kind="stable")[:FOCUS_TERMS]
        focus = np.zeros(weights.shape)
        focus[heavy, columns] = weights[heavy, columns]
        self.rows = np.flatnonzero(focus.any(axis=1))
        self.focus = focus[self.rows]
        squares = weights.astype(float) ** 2
        self.length = np.sqrt(squares.sum(axis=0))
        self.rest = np.sqrt(np.maximum(squares.sum(axis=0) - (focus ** 2).sum(axis=0), 0))
        self.columns, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))
        #: Least score that can still be among the best.
        self.least = np.ones(weights.shape[1])

    def add(self, ids: np.ndarray, impacts: np.ndarray, lengths: np.ndarray) -> None:
        """Look at a bucket: documents with their impacts (a column for each term) and lengths, the longest first."""
        slack = 1 + 1e-9
        live = np.flatnonzero(self.length * lengths[0] * slack >= self.least)
        if not len(live):
            return
        seen, focus = impacts[:, self.rows].astype(float), self.focus[:, live]
        left = np.maximum(lengths[:, None] ** 2 - seen ** 2 @ (focus > 0), 0)
        bound = seen @ focus + np.sqrt(left * slack) * self.rest[live]
        at, which = np.nonzero(bound * slack >= self.least[live])
        which = live[which]
        order = np.argsort(which, kind="stable")
        at, which = at[order], which[order]
        starts = np.flatnonzero(np.diff(which, prepend=-1))
        found = [np.zeros(0, np.int64)]
        for rows, column in zip(np.split(at, starts[1:]), which[starts], strict=False):
            there = self.terms[column]
            found.append(impacts[np.ix_(rows, there)] @ self.weights[there, column])
        scores = np.concatenate(found)
        real = scores > 0
        which, new, scores = (np.concatenate(x) for x in (
            (self.columns, which[real]), (self.ids, ids[at[real]]), (self.scores, scores[real])))
        order = np.lexsort((new, -scores, which))
        which, new, scores = which[order], new[order], scores[order]
        rank = np.arange(len(which)) - np.searchsorted(which, which)
        last = rank == self.most - 1
        self.least[which[last]] = scores[last]
        self.columns, self.ids, self.scores = (x[rank < self.most] for x in (which, new, scores))


def _search(docs: DataFrame, queries: Queries, most: int, id_col: str, text: str) -> DataFrame:
    """Each task's best documents for these queries: item, id, score."""
    found = matched_terms(docs, queries.vocabulary, id_col, text).checkpoint()
    whole = found.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    documents, length = whole["documents"], whole["terms"]
    # One row for each term of the queries.
    having = found.select(F.explode("term").alias("term")).groupBy("term").count().toPandas()
    frequencies = np.zeros(len(queries.vocabulary), np.int64)
    frequencies[having["term"]] = having["count"]
    weights = queries.counts * term_weights(documents, frequencies)[:, None]
    size = len(frequencies)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leading = _Best(weights, most)
        for batch in batches:
            counts = batch["term"].map(len).to_numpy(np.int64)
            if not counts.sum():
                continue
            of = np.repeat(np.arange(len(batch)), counts)
            term, tf = (np.concatenate(batch[c].to_numpy()).astype(np.int64) for c in ("term", "tf"))
            spread = np.array([25 + 75 * int(n) * documents // length for n in batch["n"]], np.int64)
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * spread[of])
            lengths = np.sqrt(np.bincount(of, impact.astype(float) ** 2, len(batch)))
            order = np.argsort(-lengths, kind="stable")
            order = order[lengths[order] > 0]
            place = np.full(len(batch), -1)
            place[order] = np.arange(len(order))
            ids, to = batch["id"].to_numpy(np.int64), place[of]
            by_place = np.argsort(to, kind="stable")
            term, impact, to = term[by_place], impact[by_place], to[by_place]
            for start in range(0, len(order), BUCKET_ROWS):
                rows = order[start:start + BUCKET_ROWS]
                a, b = np.searchsorted(to, (start, start + len(rows)))
                dense = np.zeros((len(rows), size), np.int64)
                dense[to[a:b] - start, term[a:b]] = impact[a:b]
                leading.add(ids[rows], dense, lengths[rows])
        yield pd.DataFrame({"item": queries.ids[leading.columns], "id": leading.ids, "score": leading.scores})

    named = found.where("id IS NOT NULL").select("id", "n", "term", "tf")
    return named.mapInPandas(best, "item long, id long, score long").checkpoint()


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = BEST, id_col: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``most`` documents with the highest score above 0 for each item: item id, ``rank``, id, ``score``.

    Equal scores go by the smaller id.  Null texts have no terms.  Documents without an id count in the statistics
    but are not ranked, repeated rows are ranked each.  Items without an id are left out; of items that share one,
    the text that comes first by code point counts.  Items are sent to the tasks a part at a time.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = items.where(F.col(item_id).isNotNull()).groupBy(F.col(item_id).cast("long").alias("id")).agg(
        F.min(item_text).alias("text")).orderBy("id")
    found = [_search(docs, part, most, id_col, text) for part in query_parts(texts.toLocalIterator())]
    none = spark.createDataFrame([], "item long, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found, none).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select(F.col("item").alias(item_id), "rank", F.col("id").alias(id_col), "score")
