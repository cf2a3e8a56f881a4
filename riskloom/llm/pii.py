"""Personal data in texts: exact formats, and boosted trees over looser candidates.

Addresses, IP numbers, cards and phones in their strict formats are always found.  Beside them,
generous patterns propose spans (spelled-out addresses, numbers in local formats, account and
identity numbers), boosted trees weigh each one's format and the words around it, and a
threshold per kind, set on examples held back from fitting, decides.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from riskloom.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone", "id")
RESULTS = "spans array<struct<kind: string, start: int, end: int, exact: boolean>>, redacted string"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# A match can't begin inside a run of digits, so none is tried there.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the number's last digit is right for the others (Luhn's formula)."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local parts grow to the left from each ``@domain``, as far as the match before."""
    after = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        reach = 64
        while start - reach > after and _LOCAL.search(text, start - reach, start).start() == start - reach:
            reach *= 2
        begin = _LOCAL.search(text, max(after, start - reach), start).start()
        if begin < start:
            yield begin, m.end()
            after = m.end()


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in the strict formats, by kind and then by start; kinds may overlap."""
    found = [("email", s, e) for s, e in _emails(text)] if "@" in text else []
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split("."))]
    found += [("card", m.start(), m.end()) for m in _CARD.finditer(text)
              if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


#: High-recall generators of further candidates.
_PROPOSED = {
    "email": re.compile(r"\b[\w.+-]{2,64}\s?(?:@|\(at\)|\[at\]|\bat\b)\s?[\w-]{1,63}(?:\s?(?:\.|\(dot\)|\[dot\]|\bdot\b)\s?[\w-]{2,63}){1,3}"),
    "phone": re.compile(r"(?<![\w.+])\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,4}(?![\w])"),
    "card": re.compile(r"(?<!\w)[0-9]{4}(?:[\x20.-]?[0-9]{3,6}){2,4}(?!\w)"),
    "id": re.compile(r"(?<!\w)(?:[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?|[0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w)"),
}
#: Words before a span that speak for personal data of some kind, and words that speak against it.
_HINTS = (
    {"mail", "email", "e-mail", "contact", "write", "reach"},
    {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "ring"},
    {"card", "visa", "mastercard", "credit", "debit", "paid"},
    {"iban", "ssn", "passport", "account", "insurance", "identity", "social"},
    {"version", "order", "isbn", "part", "serial", "release", "model", "page", "pages", "section",
     "chapter", "date", "between", "from", "score", "ratio", "item", "invoice", "ticket"},
)


def _features(text: str, kind: str, start: int, end: int) -> list[int]:
    span, digits = text[start:end], _digits(text[start:end])
    groups = re.findall(r"[0-9]+", span)
    before = re.findall(r"[a-z-]+", text[max(0, start - 40):start].lower())[-4:]
    return [
        list(_PROPOSED).index(kind), min(len(span), 255), min(len(digits), 255), min(len(groups), 255),
        max(map(len, groups), default=0) % 256, min(map(len, groups), default=0) % 256,
        len(groups[-1]) % 256 if groups else 0, len(groups[0]) % 256 if groups else 0,
        *(min(span.count(c), 255) for c in "-. ()/@"), "at" in span.lower() and "dot" in span.lower(),
        len(digits) >= 13 and luhn(digits), bool(re.match(r"(19|20)[0-9]{2}\b", span)),
        *(any(w in hints for w in before) for hints in _HINTS),
    ]


def made_up_examples(count: int, seed: int = 7) -> Iterator[tuple[str, str, bool]]:
    """Invented sentences as (before, span, personal): no number or address in them is anyone's."""
    rng = random.Random(seed)
    number = lambda *sizes: ["".join(rng.choice("0123456789") for _ in range(n)) for n in sizes]
    name = lambda: "".join(rng.choice(["ba", "lo", "mi", "ner", "tas", "ku", "del"]) for _ in range(rng.randint(2, 3)))
    filler = ["then", "the", "it was", "we had", "of", "and"]

    def good_card() -> str:
        start = number(15)[0]
        return next(start + c for c in "0123456789" if luhn(start + c))

    for _ in range(count):
        hint = lambda i: rng.choice([*sorted(_HINTS[i]), *filler]) + rng.choice([" ", ": ", " is "])
        plain = lambda: rng.choice([*sorted(_HINTS[4]), *filler]) + rng.choice([" ", ": ", " is "])
        card = good_card()
        yield from (
            (hint(0), f"{name()}{rng.choice([' at ', ' (at) ', '[at]'])}{name()}{rng.choice([' dot ', ' (dot) ', '[dot]'])}com", True),
            (rng.choice(filler) + " ", f"{name()} at {name()}.{rng.choice([name(), 'The', 'It'])}", False),
            (hint(1), rng.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(*number(3, 3, 4)), True),
            (hint(2), rng.choice([card, " ".join(card[i:i + 4] for i in (0, 4, 8, 12)), number(16)[0]]), True),
            (hint(3), rng.choice(["-".join(number(3, 2, 4)), "GB" + number(2)[0] + " BANK " + " ".join(number(4, 4, 4, 2)),
                                  "DE" + number(20)[0]]), True),
            (plain(), f"{rng.randint(1900, 2099)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", False),
            (plain(), rng.choice(["{}-{}", "{} {}", "{}/{}", "{}.{}"]).format(*number(rng.randint(2, 4), rng.randint(2, 4))), False),
            (plain(), rng.choice(["{}-{}-{}-{}", "{}.{}.{}"]).format(*number(3, 2, 5, 3)), False),
            ("order ", number(rng.choice([13, 14, 15]))[0], False),
        )


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in _PROPOSED.items():
        if kind != "email" or "@" in text or "dot" in text.lower():
            yield from ((kind, m.start(), m.end()) for m in pattern.finditer(text))


@lru_cache(maxsize=1)
def fitted_selector(examples: int = 500, precision: float = 0.99) -> tuple[BoostedTrees, dict[str, float]]:
    """The trees, and for each kind the lowest probability from which on held-back examples are this precise."""
    rows = []
    for before, span, personal in made_up_examples(examples):
        text = f"{before}{span} and so on"
        rows += [(kind, personal, _features(text, kind, s, e)) for kind, s, e in _proposals(text)
                 if s == len(before) and e == s + len(span)]
    features, labels = np.array([r[2] for r in rows], np.int64), np.array([r[1] for r in rows], float)
    held = np.arange(len(rows)) % 4 == 0
    trees = BoostedTrees(features[~held], labels[~held])
    p, thresholds = trees.probabilities(features), {}
    for kind in _PROPOSED:
        own = held & np.array([r[0] == kind for r in rows])
        order = np.argsort(-p[own])
        right = np.cumsum(labels[own][order]) / np.arange(1, own.sum() + 1)
        precise = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(p[own][order][precise[-1]])) if len(precise) else 1.1
    return trees, thresholds


def find_spans(texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    """For each text its spans (kind, start, end, exact) by kind and start, in code points.

    Candidates that touch an exact span are left out, and of those that overlap the likeliest stays.
    """
    trees, thresholds = fitted_selector()
    exact = [exact_spans(t) if re.search(r"[0-9@]", t) else [] for t in texts]
    proposed = [(i, kind, s, e) for i, t in enumerate(texts) if re.search(r"[0-9@]|\bdot\b|[\[(]dot", t)
                for kind, s, e in _proposals(t)]
    chosen: list[list[tuple[str, int, int, bool]]] = [[(*x, True) for x in spans] for spans in exact]
    if proposed:
        p = trees.probabilities(np.array([_features(texts[i], *x) for i, *x in proposed], np.int64))
        taken = {i: bytearray(len(texts[i])) for i, *_ in proposed}
        for i, used in taken.items():
            for _, s, e in exact[i]:
                used[s:e] = b"x" * (e - s)
        for k in np.argsort(-p, kind="stable"):
            i, kind, s, e = proposed[k]
            if p[k] >= thresholds[kind] and b"x" not in taken[i][s:e]:
                taken[i][s:e] = b"x" * (e - s)
                chosen[i].append((kind, s, e, False))
    return [sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1])) for spans in chosen]


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += text[at:start], f"[{kind}]"
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with ``spans`` (kind, start, end in code points, exact) and ``redacted``, the text without them.

    A null text has no spans and stays null.  Columns of ``docs`` with these names are replaced.
    """
    rest = docs.drop("spans", "redacted")
    schema = StructType(rest.schema.fields + DataType.fromDDL(RESULTS).fields)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch[text]]
            spans = find_spans(texts)
            yield batch.assign(
                spans=[[dict(zip(("kind", "start", "end", "exact"), x, strict=True)) for x in s] for s in spans],
                redacted=[t if t is None else redact(t, s) for t, s in zip(batch[text], spans, strict=True)])

    return rest.mapInPandas(rows, schema)


def span_list(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
