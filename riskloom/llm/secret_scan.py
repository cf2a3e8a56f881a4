"""Secrets in texts: known formats, and strings that look random under a battery of tests.

For each long string without spaces the encoding is inferred from its characters.  Three tests ask
whether it may be random in that encoding: a chi-squared test of how even the characters are, one of
runs above and below the middle of the alphabet, and one of correlation between neighbours.  How
unlikely such evenness is for ordinary writing gives a p-value; within a document those are put
through false-discovery control in which longer strings, whose tests can tell more, weigh more.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from math import erfc, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERIES = 0.02
#: Each of the three tests rejects randomness below this.
LEAST_P = 0.003

_ASSIGN = re.compile(
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}+={0,2}")
_LETTERS = string.ascii_uppercase + string.ascii_lowercase
#: Encodings by the characters they use, in their order; the first that has all of a string's counts.
_ENCODINGS = (
    "0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567", string.digits + string.ascii_lowercase,
    _LETTERS + string.digits, _LETTERS + string.digits + "+/", _LETTERS + string.digits + "-_",
)
#: Chance that two characters of ordinary writing are equal; in a small alphabet at least 1.8 times an even one's.
_ORDINARY_MATCH = 0.065


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in the known formats, by start and then by kind; kinds may overlap."""
    found = [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _above(z: float) -> float:
    return erfc(z / sqrt(2)) / 2


def ordinary_p(text: str) -> float:
    """Chance that ordinary writing looks as random as this string; 1 if a test rejects randomness."""
    alphabet = next((a for a in _ENCODINGS if set(text) <= set(a)), None)
    if alphabet is None or text.isdigit() or text.isalpha() and (text.islower() or text.isupper()):
        return 1.0
    n, m = len(text), len(alphabet)
    even = sum(c * c for c in Counter(text).values()) * m / n - n
    place = [alphabet.index(c) - (m - 1) / 2 for c in text]
    high = sum(x > 0 for x in place)
    expected = 1 + 2 * high * (n - high) / n
    runs = 1 + sum((x > 0) != (y > 0) for x, y in zip(place, place[1:], strict=False))
    spread = sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    serial = sum(x * y for x, y in zip(place, place[1:], strict=False)) / max(sum(x * x for x in place), 1e-9)
    tests = (_above((even - (m - 1)) / sqrt(2 * (m - 1))), 2 * _above(abs(runs - expected) / spread),
             2 * _above(abs(serial) * sqrt(n)))
    if min(tests) < LEAST_P:
        return 1.0
    uneven = max(_ORDINARY_MATCH, 1.8 / m) * m - 1
    return 1 - _above((even - (m - 1) - (n - 1) * uneven) / sqrt(2 * (m - 1) + 4 * n * uneven))


def random_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Strings that don't touch a known span and pass the tests, with few false ones among them."""
    at = [m.span() for m in _LONG.finditer(text)]
    if not at:
        return []
    edges, k, free = sorted((s, e) for _, s, e in known), 0, []
    for s, e in at:
        while k < len(edges) and edges[k][1] <= s:
            k += 1
        if k == len(edges) or edges[k][0] >= e:
            free.append((s, e))
    mean = sum(e - s for s, e in free) / max(1, len(free))
    ranked = sorted((ordinary_p(text[s:e].rstrip("=")) * mean / (e - s), s, e) for s, e in free)
    last = max((i for i, (p, _, _) in enumerate(ranked, 1) if p <= FALSE_DISCOVERIES * i / len(ranked)), default=0)
    return [("random", s, e) for _, s, e in ranked[:last]]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with ``secrets``: kind, start and end in code points, by start and then by kind.

    A null or empty text has none.  A column of ``docs`` with that name is replaced.
    """
    rest = docs.drop("secrets")
    new = DataType.fromDDL("secrets array<struct<kind: string, start: int, end: int>>")

    def spans(t: str) -> list[dict]:
        known = known_spans(t)
        every = sorted(known + random_spans(t, known), key=lambda x: (x[1], KINDS.index(x[0])))
        return [dict(zip(("kind", "start", "end"), x, strict=True)) for x in every]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(secrets=[spans(t or "") for t in batch[text]])

    return rest.mapInPandas(rows, StructType(rest.schema.fields + new.fields))
