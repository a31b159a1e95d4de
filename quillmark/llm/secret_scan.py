"""Finds secrets in texts: by their form, and by the entropy of strings that no form describes.

Three forms are known: values assigned to names such as ``password``, cloud
access keys, and long hexadecimal numbers.  Any other long run of characters
is a candidate.  A window slides over it, and the Shannon entropy of the
characters in the window is kept up to date from their counts, one character
in and one out.  Keys are drawn at random, so they reach an entropy that words
and identifiers do not.  What an allow list describes is no secret.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, ENTROPY = KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_MIN_ASSIGNED = 6
# Runs at least as long as a key of their kind.
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_NUMBER = re.compile(r"[0-9a-f]{24,}")


@dataclass(frozen=True)
class CharacterClass:
    """Strings of some characters, and the entropy in bits that a window of a random one reaches."""

    characters: str
    window: int
    min_entropy: float


# Tried in this order.  Words written together stay below 3.9 bits in a window of 24 characters.
CLASSES = (
    CharacterClass("0-9A-Fa-f", 24, 3.0),
    CharacterClass("A-Za-z0-9+/_=-", 24, 4.0),
)
_WORD = "(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)"
# Long strings that are no secrets.
ALLOWED = (
    r"[0-9]+",  # numbers
    r"[A-Za-z+/_=-]+",  # words written together
    rf"[+/_=-]*{_WORD}(?:[+/_=-]+{_WORD})*[+/_=-]*",  # names and paths made of words and numbers
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r".*(?:EXAMPLE|example).*",  # sample values of manuals
)


def dense_spans(run: str, window: int, min_entropy: float) -> list[tuple[int, int]]:
    """The parts of ``run`` covered by windows of at least ``min_entropy`` bits, as (start, end)."""
    # With counts c in the window its entropy is log2(window) - sum(c * log2(c)) / window.
    weight = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    most = window * (log2(window) - min_entropy) + 1e-9
    counts, total, spans = defaultdict(int), 0.0, []
    for end, char in enumerate(run, 1):
        counts[char] += 1
        total += weight[counts[char]] - weight[counts[char] - 1]
        start = end - window
        if start > 0:
            gone = run[start - 1]
            counts[gone] -= 1
            total += weight[counts[gone]] - weight[counts[gone] + 1]
        if start >= 0 and total <= most:
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], end
            else:
                spans.append((start, end))
    return spans


class Scanner:
    """Finds the secrets of a text as (kind, start, end), in code points, ``end`` exclusive."""

    def __init__(self, classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED):
        self.classes = [(re.compile(f"[{c.characters}]{{{c.window},}}"), c) for c in classes]
        self.allowed = re.compile("|".join(f"(?:{a})" for a in allowed) or "(?!)")

    def known_forms(self, text: str) -> list[tuple[str, int, int]]:
        lower, found = text.lower(), []
        if any(name in lower for name in _ASSIGNED_NAMES):
            found += [(ASSIGN, *m.span()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= _MIN_ASSIGNED]
        found += [(ACCESS, *m.span()) for m in _ACCESS_KEY.finditer(text)]
        return found + [(HEX, *m.span()) for m in _HEX_NUMBER.finditer(text)]

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        text = text or ""
        found = self.known_forms(text)
        for runs, kind in self.classes:
            for run in runs.finditer(text):
                if self.allowed.fullmatch(run[0]):
                    continue
                spans = [(run.start() + a, run.start() + b) for a, b in dense_spans(run[0], kind.window, kind.min_entropy)]
                found += [(ENTROPY, a, b) for a, b in spans if all(b <= start or end <= a for _, start, end in found)]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, scanner: Scanner | None = None) -> Column:
    """The secrets of each text as an array of (kind, start, end), by start and then by kind.

    Positions count code points.  Secrets of known forms (``assign``,
    ``access``, ``hex``) may overlap each other; those found by their entropy
    overlap no other.  A null or empty text has none.
    """
    scanner = scanner or Scanner()

    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in scanner.find(t)] for t in texts], dtype=object)

    return of(text)


def find_secrets(docs: DataFrame, scanner: Scanner | None = None) -> DataFrame:
    """``(doc_id, kind, start, end, secret)``: every secret of ``docs`` (doc_id, text) with its characters."""
    found = docs.select("doc_id", "text", secret_spans(F.col("text"), scanner).alias("spans"))
    each = found.select("doc_id", "text", F.inline("spans"))
    return each.select("doc_id", "kind", "start", "end", F.expr("substring(text, start + 1, end - start)").alias("secret"))


def listed(spans: Column) -> Column:
    """An array of spans written as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
