"""Near-duplicate documents by SimHash, found through hierarchical indexes in Gray order.

Two fingerprints that differ in two bits agree in one of three blocks of bits.  So each fingerprint
is sent to three places, one for each block, and meets there all that have the same bits in it.
Blocks that very many share are split into three again, by the bits that are left.  In every place
the fingerprints stand by their rank in the Gray code, next to others that share most bits.  A node
of the index covers a stretch of that order and holds the bits that all its fingerprints share, less
those that the node above holds already.  A search goes down from the top, adds up the bits that
differ, and leaves a whole group as soon as there are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components, merged_labels
from riskloom.session import shared_dir

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
#: Fingerprints that an index holds, about.
INDEX_ROWS = 32_768
#: So many may share a block of bits before the rest of their bits splits them.
BLOCK_ROWS = 4_096
_FAN_OUT = 8
#: Searched together; so many times BLOCK_ROWS pairs can be looked at in one step.
_QUERIES = 128


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the lower-cased (A-Z) text's word shingles, repeats included; 0 without words.

    A bit is 1 if it is set in over half of the shingles' hashes.  A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 65_536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = np.fromiter((simhash(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"id": batch["id"], "fingerprint": made.view(np.int64)})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(
        rows, "id long, fingerprint long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Search tree over groups of fingerprints that stand in Gray order.

    ``ones`` and ``zeros`` hold, for each group, the bits set in all and in none of its members.
    """

    def __init__(self, ones: np.ndarray, zeros: np.ndarray):
        levels = [(ones, zeros)]
        while len(levels[-1][0]) > 1:
            starts = np.arange(0, len(levels[-1][0]), _FAN_OUT)
            levels.append(tuple(np.bitwise_and.reduceat(x, starts) for x in levels[-1]))
        self.levels = []
        above = np.zeros(1, np.uint64)
        for ones, zeros in reversed(levels):
            shared = ones | zeros
            # Only what the node above doesn't hold yet.
            own = shared & ~(above[np.arange(len(ones)) // _FAN_OUT] if len(ones) > 1 else above)
            self.levels.append((ones, own))
            above = shared

    def search(self, wanted: np.ndarray, most_bits: int, same: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``wanted``, group) that agree in all bits of ``same`` and differ in at most ``most_bits``."""
        who, node = np.arange(len(wanted)), np.zeros(len(wanted), np.int64)
        differ = np.zeros(len(wanted), np.int64)
        for depth, (ones, own) in enumerate(self.levels):
            if depth:
                n = len(who)
                who, differ = np.repeat(who, _FAN_OUT), np.repeat(differ, _FAN_OUT)
                node = np.repeat(node * _FAN_OUT, _FAN_OUT) + np.tile(np.arange(_FAN_OUT), n)
                there = node < len(ones)
                who, differ, node = who[there], differ[there], node[there]
            apart = (wanted[who] ^ ones[node]) & own[node]
            differ = differ + np.bitwise_count(apart)
            near = (differ <= most_bits) & (apart & same == 0)
            who, differ, node = who[near], differ[near], node[near]
        return who, node


def block_masks(most_bits: int = MOST_BITS) -> list[list[int]]:
    """Masks of agreeing bits: level by level, each with one more than ``most_bits`` finer ones on the next.

    A finer mask adds a block of the bits that are left.  Fingerprints that agree in a mask and differ in
    ``most_bits`` or less agree in one of its finer masks too.  On the last level so few bits are left that
    only BLOCK_ROWS fingerprints can share all others.
    """
    levels = [[0]]
    while 64 - min(m.bit_count() for m in levels[-1]) > BLOCK_ROWS.bit_length() - 1:
        finer = []
        for mask in levels[-1]:
            left = [b for b in range(64) if not mask >> b & 1]
            finer += [mask | sum(1 << int(b) for b in block) for block in np.array_split(left, most_bits + 1)]
        levels.append(finer)
    return levels


def _in_blocks(prints: DataFrame, most_bits: int) -> DataFrame:
    """``id``, ``fingerprint``, ``mask`` and ``block``: each fingerprint once for each mask by which it is searched."""
    done = []
    levels = [np.array(masks, np.uint64).view(np.int64).tolist() for masks in block_masks(most_bits)]
    waiting = prints.select("id", "fingerprint", F.lit(0).alias("at"))
    for depth, masks in enumerate(levels[1:], start=1):
        first = F.col("at") * (most_bits + 1)
        spread = waiting.select("id", "fingerprint", F.explode(F.sequence(first, first + most_bits)).alias("at"))
        mask = F.get(F.lit(masks), F.col("at"))
        spread = spread.select("id", "fingerprint", "at", mask.alias("mask"), F.col("fingerprint").bitwiseAND(mask).alias("block"))
        if depth == len(levels) - 1:
            done.append(spread.drop("at"))
            break
        spread = spread.checkpoint()
        full = spread.groupBy("at", "block").count().where(F.col("count") > BLOCK_ROWS).drop("count").checkpoint()
        if full.isEmpty():
            done.append(spread.drop("at"))
            break
        done.append(spread.join(full, ["at", "block"], "left_anti").select("id", "fingerprint", "mask", "block"))
        waiting = spread.join(full, ["at", "block"], "left_semi").select("id", "fingerprint", "at")
    return reduce(DataFrame.unionByName, done)


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``id`` whose distinct ``fingerprint`` differ in few bits."""
    shared_dir(prints.sparkSession)
    parts = (most_bits + 1) * prints.count() // INDEX_ROWS + 1

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        there = pd.concat([pd.DataFrame({"id": [], "fingerprint": [], "mask": []}, dtype="int64"), *batches])
        for mask, members in there.groupby("mask"):
            same = np.array([mask], np.int64).view(np.uint64)[0]
            bits, ids = members["fingerprint"].to_numpy().view(np.uint64), members["id"].to_numpy()
            order = np.lexsort((gray_rank(bits), bits & same))
            bits, ids = bits[order], ids[order]
            index, labels = GrayIndex(bits, ~bits), np.arange(len(ids))
            for start in range(0, len(bits), _QUERIES):
                who, found = index.search(bits[start:start + _QUERIES], most_bits, same)
                labels = merged_labels(labels, start + who, found)
            linked = labels != np.arange(len(ids))
            yield pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})

    blocks = _in_blocks(prints, most_bits).repartition(parts, "mask", "block")
    return blocks.select("id", "fingerprint", "mask").mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``most_bits`` bits, its own included.  Texts without words (null, empty, white space) share
    the fingerprint zero.  Rows without an id can't be named: they link nothing, and their
    component is null.  Repeated rows each have a row in the result.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text, shingle_words).checkpoint()
    distinct = prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(near_links(distinct.select("id", "fingerprint"), most_bits))
    named = distinct.join(groups, "id", "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("_print"), "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                        shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without all but the smallest id of each group of near duplicates.

    Of rows with the same id one stays; rows without an id all stay.
    """
    groups = near_duplicates(docs, id_col, text, shingle_words, most_bits)
    others = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_id")).distinct()
    kept = docs.join(others, F.col(id_col) == F.col("_id"), "left_anti")
    alone = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_alone", alone).dropDuplicates([id_col, "_alone"]).drop("_alone")
