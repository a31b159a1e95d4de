"""Sums of similarities between a block of texts and a block of authors, with arrays.

Each term is compared with all authors of the block at once, so a similarity
costs a few nanoseconds and never becomes a row of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Functions that run in Python workers travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS_SCHEMA = "_text long, n_terms long, _author long, total double"
APART_SCHEMA = "_text long, n_terms long, _author long, total array<double>"
ODDS_SCHEMA = f"{SUMS_SCHEMA}, odds double"
GATHERED_SCHEMA = "_text long, n_terms long, totals array<struct<_author: long, total: double>>"
# Texts that are summed together; their sums should stay in the processor's cache.
TEXTS_AT_A_TIME = 500
# Similarities made at a time, so that they stay in the cache, too.
CACHED_VALUES = 60_000
# Scores that round to the same three decimals are at most this far apart.
ROUNDING = 0.0011
# Single precision serves profiles whose distance from the middle of their term is at most this many deviations;
# a similarity is then wrong by less than ``SINGLE_ERROR``.
SINGLE_RANGE = 1_000
SINGLE_ERROR = 2e-4
# Log odds beyond this count as this.
MAX_LOG_ODDS = 500.0
# Pairs of text and author that are summed exactly at a time.
PAIRS_AT_A_TIME = 20_000


def block_columns(is_text: bool, no: str, a: str, b: str) -> list[Column]:
    """The columns of a block's rows: terms of texts (value and the text's number of terms) or of profiles (mu and sigma)."""
    return [
        F.lit(is_text).alias("is_text"),
        F.col(no).alias("no"),
        "term",
        F.col(a).cast("double").alias("a"),
        F.col(b).cast("double").alias("b"),
    ]


def _similarities(found: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """exp(-(found / sigma)^2 / 2) in place, for differences ``found``; with sigma 0 it means nothing."""
    found /= sigma
    found *= found
    found *= -0.5
    return np.exp(found, out=found)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, with the start and end of each."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, int)
    return values[starts], starts, np.r_[starts[1:], len(values)].astype(int)


class _TermProfiles:
    """One term's mu and sigma for the authors of a block who have it.

    Where most authors do, there is a place for each: one at an infinite
    distance, whose similarity is 0, for those who do not.
    """

    def __init__(self, who: np.ndarray, mu: np.ndarray, sigma: np.ndarray, n_authors: int, single: bool):
        self.all = 2 * len(who) > n_authors
        if self.all:
            full = np.full(n_authors, np.inf), np.ones(n_authors)
            full[0][who], full[1][who] = mu, sigma
            mu, sigma = full
        self.who, self.mu, self.sigma = who, mu, sigma
        self.constant = np.flatnonzero(sigma == 0)
        self.single = single
        if single:
            finite = mu[np.isfinite(mu)]
            self.middle = np.median(finite) if len(finite) else 0.0
            distance = np.where(mu == np.inf, 0.0, np.abs(mu - self.middle) / sigma)
            fits = (distance <= SINGLE_RANGE) & (sigma > 1e-15) & (sigma < 1e15)
            self.exact = np.flatnonzero(~fits & (sigma != 0))
            with np.errstate(all="ignore"):
                self.near, self.scale = (mu - self.middle).astype(np.float32), (-0.5 / sigma**2).astype(np.float32)

    def similarities(self, x: np.ndarray) -> np.ndarray:
        """One row per value ``x``, one column per profile; with sigma 0, 1 on an exact match else 0."""
        if self.single:
            found = np.subtract.outer((x - self.middle).astype(np.float32), self.near)
            found *= found
            found *= self.scale
            np.exp(found, out=found)
            if len(self.exact):
                found[:, self.exact] = _similarities(np.subtract.outer(x, self.mu[self.exact]), self.sigma[self.exact])
        else:
            found = _similarities(np.subtract.outer(x, self.mu), self.sigma)
        if len(self.constant):
            found[:, self.constant] = np.equal.outer(x, self.mu[self.constant])
        return found

    def add(self, total: np.ndarray, rows: np.ndarray, x: np.ndarray, weight: float) -> None:
        """Adds the similarities of the texts ``rows``, in order, to their sums."""
        step = max(1, CACHED_VALUES // max(len(self.mu), 1))
        if len(x) > step:
            for i in range(0, len(x), step):
                self.add(total, rows[i : i + step], x[i : i + step], weight)
            return
        part = self.similarities(x)
        if weight != 1:
            part *= weight
        if (rows[1:] == rows[:-1]).any():
            np.add.at(total, rows if self.all else np.ix_(rows, self.who), part)
        elif not self.all:
            total[np.ix_(rows, self.who)] += part
        elif rows[-1] - rows[0] == len(rows) - 1:
            total[rows[0] : rows[-1] + 1] += part
        else:
            total[rows] += part


class _Block:
    """The profiles of a block of authors, and the sums of texts over them."""

    def __init__(self, term: np.ndarray, no: np.ndarray, mu: np.ndarray, sigma: np.ndarray, weights: list[float]):
        self.authors, who = np.unique(no, return_inverse=True)
        order = np.lexsort((who, term))
        self.who, self.mu, self.sigma = who[order], mu[order], sigma[order]
        self.terms, starts, ends = _runs(term[order])
        self.place = {key: at for key, *at in zip(self.terms.tolist(), starts.tolist(), ends.tolist())}
        # Orders profile rows by term and author, to find single ones.
        self.keys = np.repeat(np.arange(len(self.terms)), ends - starts) * len(self.authors) + self.who
        self.weights = weights
        self.known: dict[tuple, _TermProfiles] = {}

    def _profiles(self, key: int, x: np.ndarray, single: bool) -> _TermProfiles:
        # An infinite value has no distance from an infinite place.
        single = single and bool(np.isfinite(x).all())
        found = self.known.get((key, single))
        if found is None:
            of = slice(*self.place[key])
            found = _TermProfiles(self.who[of], self.mu[of], self.sigma[of], len(self.authors), single)
            self.known[key, single] = found
        return found

    def totals(self, term: np.ndarray, rows: np.ndarray, x: np.ndarray, size: int, single: bool, apart: bool) -> np.ndarray:
        """The sums of ``size`` texts, by author, from their terms in order; ``apart`` has those of each feature."""
        total = np.zeros((len(self.weights) if apart else 1, size, len(self.authors)), np.float32 if single else float)
        for key, i, j in zip(*(run.tolist() for run in _runs(term))):
            feature = key % len(self.weights)
            if key in self.place and self.weights[feature]:
                into = total[feature if apart else 0]
                self._profiles(key, x[i:j], single).add(into, rows[i:j], x[i:j], self.weights[feature])
        return total

    def exactly(self, term: np.ndarray, rows: np.ndarray, x: np.ndarray, text: np.ndarray, author: np.ndarray) -> np.ndarray:
        """The sums of single pairs of ``text`` and ``author``, in double precision."""
        order = np.argsort(rows, kind="stable")
        at = np.minimum(np.searchsorted(self.terms, term[order]), max(len(self.terms) - 1, 0))
        order = order[self.terms[at] == term[order]]
        at = np.searchsorted(self.terms, term[order])
        starts = np.searchsorted(rows[order], np.arange(rows.max() + 2))
        weight = np.array(self.weights)[term[order] % len(self.weights)]
        sums = []
        for first in range(0, len(text), PAIRS_AT_A_TIME):
            texts, authors = text[first : first + PAIRS_AT_A_TIME], author[first : first + PAIRS_AT_A_TIME]
            lengths = starts[texts + 1] - starts[texts]
            pair = np.repeat(np.arange(len(texts)), lengths)
            mine = np.arange(len(pair)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[texts][pair]
            wanted = at[mine] * len(self.authors) + authors[pair]
            found = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            met = self.keys[found] == wanted
            pair, mine, found = pair[met], mine[met], found[met]
            value, mu, sigma = x[order[mine]], self.mu[found], self.sigma[found]
            similar = np.where(sigma == 0, value == mu, _similarities(value - mu, sigma))
            sums.append(np.bincount(pair, similar * weight[mine], len(texts)))
        return np.concatenate(sums) if sums else np.empty(0)


def _best(total: np.ndarray, n_terms: np.ndarray, top: int, error: float = 0.0) -> np.ndarray:
    """Which sums can be among the ``top`` best scores of their text, once scores are rounded.

    Each sum may be wrong by ``error`` for each term of the text.
    """
    if top >= total.shape[1]:
        return np.ones(total.shape, bool)
    # NaN sorts last, as the highest score, as in Spark.
    least = (total.max(axis=1) if top == 1 else np.partition(total, -top, axis=1)[:, -top]) - (ROUNDING / 100 + 2 * error) * n_terms
    return ~(total < least[:, None])


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names.split())


def _lists(length: int, n: int, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * length, values)


def _all_sums(total: np.ndarray, n_terms: np.ndarray, texts: np.ndarray, authors: np.ndarray, form: str) -> pa.RecordBatch:
    """Every sum of some texts: a row each, one array of all features for each, or one list for each text."""
    if form == "gathered":
        pairs = [pa.array(np.tile(authors, len(texts))), pa.array(total[0].ravel())]
        lists = _lists(len(authors), len(texts), pa.StructArray.from_arrays(pairs, names=["_author", "total"]))
        return _batch("_text n_terms totals", texts, n_terms, lists)
    found = pa.array(total[0].ravel())
    if form == "apart":
        found = _lists(len(total), total[0].size, pa.array(np.moveaxis(total, 0, -1).ravel()))
    return _batch("_text n_terms _author total", np.repeat(texts, len(authors)), np.repeat(n_terms, len(authors)), np.tile(authors, len(texts)), found)


def block_sums(top: int | None, weights: list[float], form: str = "rows", intercept: float = 0.0):
    """A function for ``applyInArrow`` that sums the similarities of a block's texts and authors.

    With ``top``, authors who cannot be among a text's ``top`` best are left
    out: sums in single precision tell who can, and only theirs are made in
    double precision.  Terms whose numbers leave the same rest when divided by
    the number of ``weights`` share the weight of that position.

    ``form`` says what is returned: "rows"; "apart", with a sum for each
    position of ``weights``; "gathered", with a list for each text; or "odds",
    rows where the first of a text also has the summed odds of all authors of
    the block, whose logarithms are ``intercept`` and the mean similarity.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch.column(name).to_numpy(zero_copy_only=False) for name in ("is_text", "no", "term", "a", "b")] for batch in batches]
        is_text, no, term, a, b = (np.concatenate(column) for column in zip(*parts))
        del parts
        known, asked = np.flatnonzero(~is_text), np.flatnonzero(is_text)
        if not len(known):
            return
        block = _Block(term[known], no[known], a[known], b[known], weights)
        at_a_time = TEXTS_AT_A_TIME // 10 if form == "apart" else TEXTS_AT_A_TIME
        texts, which = np.unique(no[asked], return_inverse=True)
        order = np.lexsort((which, term[asked], which // at_a_time))
        asked, which = asked[order], which[order]
        single = top is not None and top < len(block.authors) and form == "rows"
        # Weights enlarge what a similarity is wrong by.
        error = SINGLE_ERROR * max(1.0, *map(abs, weights)) if single else 0.0
        with np.errstate(all="ignore"):
            for first in range(0, len(texts), at_a_time):
                now = texts[first : first + at_a_time]
                mine = slice(*np.searchsorted(which // at_a_time, [first // at_a_time, first // at_a_time + 1]))
                terms, rows, x = term[asked[mine]], which[mine] - first, a[asked[mine]]
                n_terms = np.empty(len(now), np.int64)
                n_terms[rows] = b[asked[mine]]
                total = block.totals(terms, rows, x, len(now), single, form == "apart")
                if top is None:
                    yield _all_sums(total, n_terms, now, block.authors, form)
                    continue
                text, author = np.nonzero(_best(total[0], n_terms, top, error))
                found = block.exactly(terms, rows, x, text, author) if single else total[0][text, author]
                columns = [now[text], n_terms[text], block.authors[author], found]
                if form == "odds":
                    odds = np.exp(np.minimum(total[0] / n_terms[:, None] + intercept, MAX_LOG_ODDS)).sum(axis=1)
                    columns.append(np.where(np.r_[True, text[1:] != text[:-1]], odds[text], 0.0))
                yield _batch("_text n_terms _author total" + " odds" * (form == "odds"), *columns)

    return sums
