"""Passages that repeat across documents, found by doubling the length of repeated windows.

A long window can only repeat if both its halves do.  So windows of half the length are compared
first, and only where these repeat are they extended to twice the length.  The first level needs no
window for every word: each long window names its half with the smallest hash, equal windows name
the same one, and those few stand for all.  No text goes through a group: a hash meets the smallest
id that has it, by aggregates that may start before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import WordHashes
from riskloom.session import shared_dir

WINDOW_WORDS = 50
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 15


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of each window of ``size`` words, from the words' hashes, in one pass."""
    out = []
    for start in range(0, len(hashes) - size + 1, _BLOCK):
        part = hashes[start:start + _BLOCK + size - 1]
        powers = np.cumprod(np.full(len(part), _BASE, np.uint64))
        undo = np.cumprod(np.full(len(part), pow(_BASE, -1, 1 << 64), np.uint64))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * powers)))
        out.append((sums[size:] - sums[:-size]) * undo[:len(part) - size + 1])
    mixed = np.concatenate(out) if out else np.zeros(0, np.uint64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def named_halves(halves: np.ndarray, per_window: int) -> np.ndarray:
    """For each long window the position of its smallest half window, the leftmost of equals."""
    if len(halves) < per_window:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(halves, per_window)
    return runs.argmin(axis=1) + np.arange(len(runs))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _digest(words: bytes) -> bytes:
    return hashlib.blake2b(words, digest_size=16).digest()


def _by_batch(df: DataFrame, make, schema: str) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield make(batch, hashes)

    return df.mapInPandas(rows, schema)


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                     window: int = WINDOW_WORDS) -> DataFrame:
    """Columns ``id``, ``windows``: hashes of its windows that also begin in a smaller id, and ``copies``: digests
    of its texts whose words all equal those of a smaller id.

    Documents without either have no row.  Windows are equal if their 64-bit hashes are.  Rows without an id are
    left out, and rows that share one count as the same document.
    """
    shared_dir(docs.sparkSession)
    half = window // 2
    per_window = window - half + 1
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")

    def first_level(batch: pd.DataFrame, known: WordHashes) -> pd.DataFrame:
        rows = []
        for i, t in zip(batch["id"], batch["text"], strict=True):
            words = _words(t)
            if len(words) >= window:
                halves = window_hashes(known.of(words), half)
                at = np.unique(named_halves(halves, per_window))
                rows.append((i, _digest(b" ".join(words)), halves[at].view(np.int64), at))
        return pd.DataFrame(rows, columns=["id", "digest", "halves", "at"])

    named = _by_batch(texts, first_level, "id long, digest binary, halves array<long>, at array<int>").checkpoint()
    whole = named.groupBy("digest").agg(F.min("id").alias("first"))
    named = named.select("id", "halves", "at", "digest").join(whole, "digest")
    copies = named.where("id > first").groupBy("id").agg(F.collect_set("digest").alias("copies"))
    halves = named.where("id = first").select("id", F.explode(F.arrays_zip("halves", "at")).alias("x")).select(
        "id", F.col("x.halves").alias("half"), F.col("x.at").alias("at"))
    twice = halves.groupBy("half").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("half")
    alive = halves.join(twice, "half").groupBy("id").agg(F.collect_set("at").alias("alive"))

    def second_level(batch: pd.DataFrame, known: WordHashes) -> pd.DataFrame:
        found = []
        for i, packed, alive in zip(batch["id"], batch["words"], batch["alive"], strict=True):
            hashes = known.of(zstandard.decompress(packed).split())
            named = named_halves(window_hashes(hashes, half), per_window)
            start = np.flatnonzero(np.isin(named, np.asarray(alive, np.int64)))
            found.append(pd.DataFrame({"id": i, "window": np.unique(window_hashes(hashes, window)[start].view(np.int64))}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "window": []})

    long = _by_batch(packed_words(texts).join(alive, "id"), second_level, "id long, window long").checkpoint()
    first = long.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = long.join(first.drop("last"), "window").where("id > first")
    return later.groupBy("id").agg(F.collect_set("window").alias("windows")).join(copies, "id", "full")


def packed_words(texts: DataFrame) -> DataFrame:
    """``id`` and ``words``: the words joined by one space and compressed, so that shuffles carry less."""

    def pack(batch: pd.DataFrame, _: WordHashes) -> pd.DataFrame:
        return pd.DataFrame({"id": batch["id"], "words": [zstandard.compress(b" ".join(_words(t))) for t in batch["text"]]})

    return _by_batch(texts.select("id", "text"), pack, "id long, words binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word goes if it lies in a window of ``window`` words that also begins in a document with a
    smaller id; windows are judged on the input.  Null and empty texts have no words, shorter texts
    than a window stay whole, and so do rows without an id.  Of the input's columns only the id and the text
    are read, so other columns may have any name.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    repeated = repeated_windows(docs, id_col, text, window)

    def cut(batch: pd.DataFrame, known: WordHashes) -> pd.DataFrame:
        rows = []
        for i, packed, windows, copies in zip(batch["id"], batch["words"], batch["windows"], batch["copies"], strict=True):
            text = zstandard.decompress(packed)
            words = text.split()
            if copies is not None and _digest(text) in set(copies):
                rows.append((i, len(words), len(words), ""))
            elif windows is None:
                rows.append((i, len(words), 0, text.decode()))
            else:
                edges = np.zeros(len(words) + window + 1, np.int64)
                starts = np.flatnonzero(np.isin(window_hashes(known.of(words), window).view(np.int64), windows))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                kept = [w for w, n in zip(words, np.cumsum(edges).tolist(), strict=False) if not n]
                rows.append((i, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"]).astype({"id": "Int64"})

    out = _by_batch(packed_words(texts).join(repeated, "id", "left"), cut, "id long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", id_col)
