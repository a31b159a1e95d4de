"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three letters
within a word) by rank.  A document is compared with each profile by the
out-of-place distance: how far each of its own frequent n-grams is from its
rank in the profile, and the full list length for one that the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.llm.tables import sample_per_group

PROFILE_SIZE = 400
# Documents per language that profiles are learned from (about; all of a rarer language).
SAMPLE_DOCS = 2_000
UNDETERMINED = "und"
# Prose in a language with a profile scores above 0.45; random letters and other languages below 0.32.
MIN_SCORE = 0.35
# Characters counted at once: bounds the memory of a very long text.
TEXT_BLOCK = 1_000_000


# Which code points are letters.
_LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the one- to three-letter n-grams of a text's words.

    Case is ignored and everything but letters separates words.  N-grams that
    straddle blocks of a million characters are not counted.
    """
    hashes, counts = [], []
    for at in range(0, len(text or ""), TEXT_BLOCK):
        codes = np.frombuffer(text[at : at + TEXT_BLOCK].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = _LETTERS[codes]
        codes = np.where(letter, codes, 0)[letter | np.append(True, letter[:-1])]
        if not codes.any():
            continue
        # A word's edge counts as a letter of its first and last n-grams.
        padded = np.concatenate(([0], codes, [0, 0])).astype(np.uint32)
        one, two, three = padded[:-2], padded[1:-1], padded[2:]
        pair = one * np.uint32(0x9E3779B1) + two * np.uint32(0x85EBCA77)
        inner = two > 0
        grams = np.concatenate(
            [two[inner], (pair ^ np.uint32(0x5BD1E995))[inner | (one > 0)], (pair * np.uint32(31) + three * np.uint32(0xC2B2AE3D))[inner]]
        )
        found, times = np.unique(grams, return_counts=True)
        hashes.append(found)
        counts.append(times)
    if len(hashes) < 2:
        return (hashes[0], counts[0]) if hashes else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
    found, at = np.unique(np.concatenate(hashes), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def most_frequent(hashes: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, by falling count; ties by hash."""
    if len(counts) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        frequent = counts >= least
        hashes, counts = hashes[frequent], counts[frequent]
    return hashes[np.argsort(-counts, kind="stable")][:size]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of all profiles' n-grams: ``ranks[language, gram]``, the profile size where one is missing."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its similarity to the text, from 0 (nothing shared) to 1 (same ranks)."""
        own = most_frequent(*ngram_counts(text), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        place = np.arange(len(own))
        distance = np.abs(self.ranks[:, at[known]] - place[known]).sum(axis=1) + self.size * (~known).sum()
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best] / (self.size * len(own)))


def learn_profiles(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Learns one profile per ``lang`` value of ``docs`` (doc_id, text, lang), from whole texts.

    Rows with a null language, id or text are ignored.  Without rows there are no
    profiles, and every text is undetermined.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null and doc_id is not null")
    sample = sample_per_group(known, "lang", "doc_id", sample_docs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counted = [ngram_counts(t) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
                times = np.bincount(at, np.concatenate([n for _, n in counted]), len(grams)).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": times})

    counts = sample.select("lang", "text").mapInPandas(count, "lang string, gram bigint, n bigint")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(by_count) - 1)
    rows = top.where(F.col("rank") < size).select("lang", "gram", "rank").toPandas()
    languages = tuple(sorted(rows["lang"].unique()))
    grams = np.unique(rows["gram"].to_numpy(np.int64)).astype(np.uint32)
    ranks = np.full((len(languages), len(grams)), size, np.int64)
    place = {lang: i for i, lang in enumerate(languages)}
    ranks[rows["lang"].map(place).to_numpy(np.int64), np.searchsorted(grams, rows["gram"].to_numpy(np.int64))] = rows["rank"]
    return LanguageProfiles(languages, grams, ranks, size)


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """The language of a text as a struct (lang_pred, score).

    A null text, or one without a letter, is ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.identify(t) for t in texts], columns=["lang_pred", "score"])

    return of(text)


def keep_identified(docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language can be told, with their columns unchanged.

    Rejects texts without letters and those whose similarity to every profile
    is below ``min_score``.
    """
    found = language_of(F.col("text"), profiles)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))
