"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of a piece's first n bytes ends in exactly one token.  That token is one of the
vocabulary's tokens that end at byte n, and the only one that the last token of the bytes before
it tolerates as its neighbour.  So one pass stores a last token for each prefix, and the ids are
read from the end backwards, whatever the number of merges.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern that goes with byte-level vocabularies, as their files' users publish it.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+".replace(
    r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
#: A space beside other white space; elsewhere a piece starts at every space.
_MORE_SPACE = re.compile(r" \s|\s ")
_REMEMBERED = 1 << 19


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabulary files write bytes.

    Printable bytes stand for themselves; the others follow in order from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Remembered(dict):
    """Results of a function of one argument, forgotten when there are too many."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[key] = self.function(key)
        return value


class BytePairs:
    """Encoder and decoder of the vocabulary in one file's text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters, model = byte_letters(), spec["model"]
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in model["vocab"].items() if set(t) <= letters.keys()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        self.merge, self.made = {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            a, b, both = (model["vocab"][t] for t in (left, right, left + right))
            self.merge[a, b] = rank
            self.made.setdefault(both, (rank, a, b))
        self.ends = ahocorasick.Automaton()
        for token, i in model["vocab"].items():
            if len(token) == 1 or i in self.made and self.apart(*self.made[i][1:], before=self.made[i][0]):
                self.ends.add_word(self.bytes_of[i].decode("latin-1"), (len(self.bytes_of[i]), i))
        self.ends.make_automaton()
        self.tolerated = Remembered(lambda pair: self.apart(*pair))
        self.packed = Remembered(lambda piece: np.array(self.ids(piece.encode()), "<u4").tobytes())
        self.packed_words = Remembered(lambda word: self._pack_pieces(" " + word))

    def apart(self, a: int, b: int, before: float = math.inf) -> bool:
        """Whether no merge of a lower rank than ``before`` joins bytes across the border of two tokens.

        Undoes the latest merge beside the border again and again.  What stood there before was free
        to merge across it until then; of equal merges, the one further left comes first.
        """
        single = (-1, 0, 0)
        while True:
            if self.merge.get((a, b), math.inf) < before:
                return False
            made_a, made_b = self.made.get(a, single), self.made.get(b, single)
            if made_a[0] < 0 and made_b[0] < 0:
                return True
            if made_a[0] > made_b[0]:
                before, a = made_a[0], made_a[2]
            else:
                before, b = made_b[0] + 0.5, made_b[1]

    def ids(self, piece: bytes) -> list[int]:
        """Ids of one piece, from the last token of each of its prefixes."""
        last: list[tuple[int, int]] = [(0, -1)] * (len(piece) + 1)
        done = 0
        for end, (size, token) in self.ends.iter(piece.decode("latin-1")):
            start = end + 1 - size
            if end >= done and (not start or self.tolerated[last[start][1], token]):
                last[end + 1], done = (start, token), end + 1
        found, at = [], len(piece)
        while at:
            at, token = last[at]
            found.append(token)
        return found[::-1]

    def _pack_pieces(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.pieces.findall(text)))

    def _pack(self, text: str) -> bytes:
        if _MORE_SPACE.search(text):
            return self._pack_pieces(text)
        first, *words = text.split(" ")
        return self._pack_pieces(first) + b"".join(map(self.packed_words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; special tokens in it are one id each."""
        packed, at = [], 0
        for found in self.specials.finditer(text):
            packed += self._pack(text[at:found.start()]), np.array(self.special[found[0]], "<u4").tobytes()
            at = found.end()
        return b"".join([*packed, self._pack(text[at:])])

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> BytePairs:
    """One encoder for each vocabulary and Python process."""
    return BytePairs(vocabulary)


def encode_texts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, ``ids`` (packed little-endian unsigned 32-bit integers) and ``decoded``, the text they give.

    ``vocabulary_file`` is a byte-level BPE file of the tokenizers library, read here and sent to the tasks.
    A null text counts as empty and has no ids; repeated rows each have a row.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = _loaded(vocabulary.value)
        for batch in batches:
            ids = [pairs.encode(text or "") for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "ids": ids, "decoded": map(pairs.decode, ids)})

    id_type = docs.select(id_col).dtypes[0][1]
    out = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).mapInPandas(
        rows, f"id {id_type}, ids binary, decoded string")
    return out.withColumnRenamed("id", id_col)
