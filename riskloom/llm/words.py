"""Words of a text, as Spark expressions and inside tasks.

A word is a run of characters other than the ASCII white space characters
(tab, line feed, vertical tab, form feed, carriage return, space).
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

_CACHED_WORDS = 1 << 20


def words_column(text: str) -> Column:
    """Array of the words of a text column; a null text has none."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACE, -1), lambda w: w != "")


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later expressions read without computing it again.

    The optimizer may copy an expression to each place that uses it, also into
    lambdas that run once per array element.  It doesn't copy through a
    generator, and exploding an array of one element keeps the row count.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


class WordHashes(dict):
    """64-bit hash of a word's bytes, remembered for the words seen lately."""

    def __init__(self, seed: int = 0):
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, self.seed)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
