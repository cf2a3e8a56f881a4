"""Nearest vectors by comparing every query with every vector.

Vectors without clusters leave nothing to skip: an index that looks at part of them misses many of the
nearest.  So each task keeps its share of the vectors and passes it by all queries, of which a part at
a time is sent to it.  Products in single precision sort out what can't be among the nearest, and only
the rest is scored in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir

#: Components of all queries that are sent to the tasks at a time, and queries compared at once.
SENT_COMPONENTS = 1 << 22
QUERIES = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaled first, so that squares neither overflow nor vanish.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _usable(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)


class _Best:
    """The best finds so far for a block of queries, unit vectors of one length."""

    def __init__(self, queries: np.ndarray, units: np.ndarray, most: int):
        self.queries, self.units, self.most = queries, units, most
        self.rough = units.astype(np.float32)
        self.at, self.ones, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        #: Score of each query's last find, once it has enough.
        self.least = np.full(len(queries), -np.inf)

    def add(self, ones: np.ndarray, units: np.ndarray, rough: np.ndarray) -> None:
        near = self.rough @ rough.T
        least = self.least
        if np.isinf(least).any() and len(ones) > self.most:
            least = np.maximum(least, np.partition(near, -self.most, axis=1)[:, -self.most])
        # Twice the largest rounding error of a product.
        error = (units.shape[1] + 4) * 2.0 ** -22
        at, there = np.nonzero(near >= (least - error).astype(np.float32)[:, None])
        # Summed pair by pair, so that a pair has one score wherever it meets.
        scores = (self.units[at] * units[there]).sum(axis=1)
        at, ones, scores = (np.concatenate(x) for x in ((self.at, at), (self.ones, ones[there]), (self.scores, scores)))
        order = np.lexsort((ones, -scores, at))
        at, ones, scores = at[order], ones[order], scores[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        last = rank == self.most - 1
        self.least[at[last]] = scores[last]
        self.at, self.ones, self.scores = (x[rank < self.most] for x in (at, ones, scores))


def _finds(vectors: DataFrame, asked: Broadcast, most: int) -> DataFrame:
    """Each task's best finds for the queries sent to it: query, one, score."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = {length: [_Best(ids[i:i + QUERIES], units[i:i + QUERIES], most) for i in range(0, len(ids), QUERIES)]
                  for length, (ids, units) in asked.value.items()}
        for batch in batches:
            for length, same in batch.groupby(batch["v"].map(len)):
                if length in blocks:
                    units = _unit(same["v"])
                    rough = units.astype(np.float32)
                    for block in blocks[length]:
                        block.add(same["one"].to_numpy(), units, rough)
        for block in (b for same in blocks.values() for b in same):
            yield pd.DataFrame({"query": block.queries[block.at], "one": block.ones, "score": block.scores})

    return vectors.select("one", "v").mapInPandas(search, "query long, one long, score double")


def nearest(vectors: DataFrame, asked: Column, k: int = 5, id_col: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows for each row where ``asked`` holds: query_id, rank, id, ``score`` (cosine).

    Equal scores go by the smaller id.  Equal vectors are searched once and stand for all their rows,
    of which the first ``k + 1`` can be among the nearest.  Vectors are compared with those of
    their own length.  Null and zero vectors, those with null or non-finite components, and rows without
    an id take no part.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("v"), asked.alias("asked"))
    rows = rows.where("id IS NOT NULL AND v IS NOT NULL").where(_usable("v"))
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(f"n <= {k + 1}")
    distinct = first.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    queries = rows.where("asked").select(F.col("id").alias("query_id"), "v")
    wanted = queries.select("v").distinct().withColumn("wanted", F.lit(True))
    distinct = distinct.join(wanted, "v", "left").select(
        F.col("ids")[0].alias("one"), "v", "ids", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    context = vectors.sparkSession.sparkContext
    distinct = distinct.repartition(context.defaultParallelism).checkpoint()
    asking = distinct.where("wanted").select("one", "v")
    parts = (asking.agg(F.sum(F.size("v"))).first()[0] or 0) // SENT_COMPONENTS + 1
    found = []
    for part in range(parts):
        sent = asking.where(F.pmod(F.xxhash64("one"), F.lit(parts)) == part).toPandas()
        by_length = {length: (same["one"].to_numpy(), _unit(same["v"])) for length, same in sent.groupby(sent["v"].map(len))}
        shared = context.broadcast(by_length)
        found.append(_finds(distinct, shared, k + 1).checkpoint())
        shared.unpersist()
    found = reduce(DataFrame.unionByName, found)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "one")
    found = found.withColumn("n", F.row_number().over(best)).where(f"n <= {k + 1}")
    lists = found.join(distinct.select("one", "ids"), "one").groupBy("query").agg(F.slice(F.array_sort(F.flatten(
        F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("id")))))),
        1, k + 1).alias("near"))
    named = distinct.where("wanted").select(F.col("one").alias("query"), "v").join(lists, "query")
    others = queries.join(named, "v").select(
        "query_id", F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k).alias("near"))
    return others.select("query_id", F.posexplode("near")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_col), (-F.col("col.far")).alias("score"))
