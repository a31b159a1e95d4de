"""Plain-Python brute-force versions of profiles and scores, for checking the Spark jobs."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

LISTS = ("prob_distr_freq_sen", "prob_distr_of_30")


def profiles(stacked, doc_counts):
    """{(author, feature, key): (n_docs, mu, sigma)} from stacked rows and per-author document counts."""
    groups = defaultdict(list)
    for r in stacked:
        groups[(r["author"], r["feature"], r["key"])].append(r["value"])
    out = {}
    for (author, feature, key), values in groups.items():
        if feature in LISTS:
            n = doc_counts[author]
            padded = values + [0.0] * (n - len(values))
            constant = len(values) == n and len(set(values)) == 1
        else:
            n = len(values)
            padded = values
            constant = len(set(values)) == 1
        if constant:
            mu, sigma = values[0], (0.0 if n >= 2 else None)
        else:
            mu = sum(padded) / n
            sigma = statistics.stdev(padded) if n >= 2 else None
        out[(author, feature, key)] = (n, mu, sigma)
    return out


def similarity(x, mu, sigma):
    if mu is None or sigma is None:
        return 0.0
    if sigma == 0:
        return 1.0 if x == mu else 0.0
    return math.exp(-(((x - mu) / sigma) ** 2) / 2)


def score(terms, profile, author):
    """100 x mean similarity of ``terms`` [(feature, key, x)] to one author's profile."""
    total = 0.0
    for feature, key, x in terms:
        _, mu, sigma = profile.get((author, feature, key), (None, None, None))
        total += similarity(x, mu, sigma)
    return 100.0 * total / len(terms)
