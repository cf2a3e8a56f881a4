"""Whitened principal components of integer vectors, by the Jacobi-Davidson method.

The covariance matrix is never formed.  Vectors stay in packed blocks on the cluster, and a pass over them
multiplies a few directions by the covariance: each task centres its blocks, multiplies them and returns their
sum, an array as small as the directions themselves.  All else works on the few directions of a search space.
Its best vectors are found by a Rayleigh-Ritz projection; each that isn't exact yet adds a direction, which comes
from a projected correction equation that some steps of the minimum residual method solve.  Components are
locked once their residuals are down to rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import shared_dir

COMPONENTS = 4
SCALE = 256
#: Vectors packed into one block.
BLOCK_ROWS = 4096
#: The search space is cut back to its best directions when it has grown to so many.
MOST_DIRECTIONS = 48
#: Steps of the inner solver for each correction, one pass over the vectors each.
INNER_STEPS = 4
MOST_TURNS = 200

Product = Callable[[np.ndarray], np.ndarray]


class Components(NamedTuple):
    """Principal components of ``n`` vectors with the per-dimension ``sums``; ``vectors`` has one in each column."""

    n: int
    sums: list[int]
    #: Sum of all variances.
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    #: Largest absolute entry of the whitened vectors' covariance minus the identity.
    identity_error: float


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``new`` outside ``basis``; those that lie inside it are left out."""
    kept = basis
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - kept @ (kept.T @ column)
        rest = np.linalg.norm(column)
        if rest > 1e-10 * size and rest > 0:
            column = column / rest
            column = column - kept @ (kept.T @ column)
            kept = np.column_stack([kept, column / np.linalg.norm(column)])
    return kept[:, basis.shape[1]:]


def minimum_residual(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one in each column, all advanced by the same passes.

    Each column's solution has the least residual in the space that its right side spans in ``steps`` products.
    """
    size = np.linalg.norm(right, axis=0)
    live = size > 0
    now = right / np.where(live, size, 1)
    before = np.zeros_like(now)
    link = np.zeros(right.shape[1])
    solution = np.zeros_like(right)
    older, old = np.zeros_like(now), np.zeros_like(now)
    cos, sin, cos_before, sin_before = (np.full(len(size), x) for x in (-1.0, 0.0, -1.0, 0.0))
    rest = size.copy()
    for _ in range(steps):
        image = product(now) - before * link
        diagonal = (now * image).sum(axis=0)
        image = image - now * diagonal
        after = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        far = sin_before * link
        above = -cos_before * link
        near = cos * above + sin * diagonal
        turned = sin * above - cos * diagonal
        length = np.hypot(turned, after)
        live &= length > 1e-300
        length = np.where(live, length, 1)
        direction = (now - old * near - older * far) / length
        cos_before, sin_before = cos, sin
        cos, sin = turned / length, after / length
        solution += np.where(live, cos * rest, 0) * direction
        rest = rest * sin
        older, old = old, direction
        live &= after > 1e-14 * size
        before, now, link = now, image / np.where(after > 0, after, 1), after
    return solution


def largest_components(product: Product, dimensions: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``product`` multiplies the matrix by the columns it gets.
    """
    wanted = min(wanted, dimensions)
    start = np.random.default_rng(seed).standard_normal((dimensions, min(dimensions, 2 * wanted)))
    locked = np.zeros((dimensions, 0))
    space = orthonormal(start, locked)
    images = product(space)
    exact = np.inf
    for _ in range(MOST_TURNS):
        inner = space.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        top = wanted - locked.shape[1]
        found, image = space @ turn[:, :top], images @ turn[:, :top]
        residuals = image - found * values[:top]
        residuals -= locked @ (locked.T @ residuals)
        errors = np.linalg.norm(residuals, axis=0)
        if not locked.shape[1]:
            exact = 4 * dimensions * np.finfo(float).eps * max(values[0], 0.0)
        full = locked.shape[1] + space.shape[1] == dimensions
        # Only leading ones are locked, so none that is larger can be missed.
        done = top if full else int(np.argmax(np.append(errors > exact, True)))
        if done:
            locked = np.column_stack([locked, found[:, :done]])
            if done == top:
                break
        if done or space.shape[1] >= MOST_DIRECTIONS:
            keep = turn[:, done:max(done + 2 * wanted, MOST_DIRECTIONS // 2)]
            space, images = space @ keep, images @ keep
        rest, far, near = found[:, done:], residuals[:, done:], values[done:top]

        def projected(x: np.ndarray) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - rest * (rest * x).sum(axis=0)

        correction = minimum_residual(lambda x: projected(product(projected(x)) - projected(x) * near), -projected(far), INNER_STEPS)
        more = orthonormal(np.column_stack([correction, far]), np.column_stack([locked, space]))[:, :dimensions]
        space, images = np.column_stack([space, more]), np.column_stack([images, product(more)])
    # One last projection puts the locked ones in order.
    inner = locked.T @ product(locked)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    return values[::-1], locked @ turn[:, ::-1]


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``x``, each component c as the whole number floor(256 c), of the usable vectors.

    Vectors that are null or hold null or non-finite components are left out, and so are empty ones.
    """
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & sound).select(
        F.col(id_col).alias("id"), F.transform(vector, lambda c: F.floor(SCALE * c.cast("double"))).alias("x"))


def fit_components(rows: DataFrame, wanted: int = COMPONENTS) -> Components | None:
    """Principal components of the distinct ``x`` in ``rows``; None without any.  Components without variance are left out."""
    spark = rows.sparkSession
    shared_dir(spark)
    distinct = rows.select("x").distinct()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                yield pd.DataFrame({"block": [np.stack(batch["x"].iloc[start:start + BLOCK_ROWS]).astype("<i8").tobytes()]})

    totals = distinct.select(F.posexplode("x")).groupBy("pos").agg(
        F.count("col").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"),
        F.sum((F.col("col") * F.col("col")).cast("decimal(38,0)")).alias("squares")).orderBy("pos").collect()
    if not totals:
        return None
    n, sums = totals[0]["n"], [int(t["sum"]) for t in totals]
    if any(t["n"] != n for t in totals):
        raise ValueError("vectors differ in length")
    dimensions, mean = len(sums), np.array([s / n for s in sums])
    trace = float(sum(n * int(t["squares"]) - int(t["sum"]) ** 2 for t in totals)) / n ** 2
    # A pass returns one small array from each task, so there are no more tasks than run at once.
    blocks = distinct.mapInPandas(pack, "block binary").coalesce(spark.sparkContext.defaultParallelism).checkpoint()

    def over_blocks(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def sums_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = 0
            for batch in batches:
                for block in batch["block"]:
                    total = total + part(np.frombuffer(block, "<i8").reshape(-1, dimensions) - mean)
            if np.ndim(total):
                yield pd.DataFrame({"part": [total.ravel()]})

        return np.sum([r["part"] for r in blocks.mapInPandas(sums_of, "part array<double>").collect()], axis=0)

    def product(directions: np.ndarray) -> np.ndarray:
        if not directions.shape[1]:
            return directions
        return over_blocks(lambda centred: centred.T @ (centred @ directions)).reshape(directions.shape) / n

    values, vectors = largest_components(product, dimensions, wanted)
    varied = values > 4 * dimensions * np.finfo(float).eps * max(trace, 1.0)
    values, vectors = values[varied], vectors[:, varied]
    if not len(values):
        return Components(n, sums, trace, values, vectors, 0.0)

    def moments(centred: np.ndarray) -> np.ndarray:
        white = centred @ vectors / np.sqrt(values)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = over_blocks(moments).reshape(-1, len(values)) / n
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    return Components(n, sums, trace, values, vectors, float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", wanted: int = COMPONENTS) -> DataFrame:
    """Per usable vector and component: id, ``component`` (from 1, by falling variance), ``n``, ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    Components are those of the distinct vectors, each counted once, so copies don't pull them; every row has its
    own results.  ``n`` is the number of distinct vectors, ``deviation`` the exact sum of squares of n times the
    vector minus the sums; one over 64 bits is an error.  ``explained`` is the component's part of all
    variance.  Vectors without any variance (a single one, say) have no components, and an empty table gives an
    empty one.  Vectors of different lengths are an error.
    """
    shared_dir(vectors.sparkSession)
    rows = integer_vectors(vectors, id_col, vector).checkpoint()
    fitted = fit_components(rows, wanted)
    id_type = vectors.select(id_col).dtypes[0][1]
    schema = (f"id {id_type}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    n, sums = fitted.n, fitted.sums
    mean, scaled = np.array([s / n for s in sums]), fitted.vectors / np.sqrt(fitted.values)
    count = len(fitted.values)
    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch["x"]).astype(np.int64)
            largest = n * int(np.abs(x).max()) + max(map(abs, sums))
            # Python's own numbers where 64 bits might be too few on the way.
            kind = np.int64 if len(sums) * largest ** 2 < 1 << 63 else object
            apart = x.astype(kind) * n - np.array(sums, kind)
            deviation = (apart * apart).sum(axis=1).astype(np.int64)
            yield pd.DataFrame({
                "id": np.repeat(batch["id"].to_numpy(), count), "component": np.tile(np.arange(1, count + 1), len(x)),
                "n": n, "deviation": np.repeat(deviation, count),
                "whitened": ((x - mean) @ scaled).ravel(), "explained": np.tile(fitted.values / fitted.trace, len(x)),
                "identity_error": fitted.identity_error})

    return rows.mapInPandas(transform, schema).withColumnRenamed("id", id_col)
