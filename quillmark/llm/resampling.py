"""Draws documents that resemble a target text collection, by importance resampling.

Texts are bags of features: all runs of one to three words, hashed to buckets.
A bucket that is more frequent in the target than in the documents raises the
weight of a document that holds it.  Documents are drawn without replacement
by adding random noise (Gumbel) to the weights and taking the highest scores.

Many lines, such as notices and menus, stand in many documents.  So texts are
cut at their newlines, the features of each distinct line are counted once and
multiplied by the line's occurrences, and the runs of words that cross from
one line to the next are counted separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.functions.plan import rank_within_groups
from quillmark.llm.tables import stored

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 5
SEED = 42
# Hashes counted at once: bounds the memory of a task.
HASH_BLOCK = 1_000_000

# Lower-cases ASCII letters and blanks what separates words: all ASCII characters but letters and digits.  Newlines stay.
_CLEAN = bytes(b if b >= 0x80 or chr(b).isalnum() or b == 10 else 32 for b in bytes(range(256)).lower())


def run_hashes(words: list[bytes]) -> list[int]:
    """The crc32 of every run of one to three words, joined by spaces."""
    spaced = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    return one + two + list(map(crc32, spaced[2:], two))


def crossing_hashes(lines: list[bytes]) -> list[int]:
    """The crc32 of every run of two or three words that begins in one line and ends in a later one."""
    hashes, before = [], []
    for line in lines:
        first = line.split(None, 2)[:2]
        for end in range(len(first)):
            for start in range(max(0, len(before) + end - 2), len(before)):
                hashes.append(crc32(b" ".join(before[start:] + first[: end + 1])))
        before = (before + first if len(first) < 2 else line.rsplit(None, 2))[-2:]
    return hashes


def _bucket_rows(hashed: Iterator[tuple[list[int], int]]) -> Iterator[pd.DataFrame]:
    """Adds up (hashes, times) by bucket, for one task."""
    totals, held, times = np.zeros(BUCKETS, np.int64), [], []

    def count() -> None:
        found = np.array(held, np.int64) % BUCKETS
        # Sums of whole numbers stay exact in doubles below 2**53.
        np.add(totals, np.bincount(found, np.concatenate(times), BUCKETS).astype(np.int64), out=totals)

    for hashes, n in hashed:
        held += hashes
        times.append(np.full(len(hashes), n, np.float64))
        if len(held) >= HASH_BLOCK:
            count()
            held, times = [], []
    if held:
        count()
    used = np.flatnonzero(totals)
    yield pd.DataFrame({"bucket": used, "n": totals[used]})


def count_features(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts of ``docs``."""

    def of_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _bucket_rows((run_hashes(line.translate(_CLEAN).split()), n) for b in batches for line, n in zip(b["line"], b["n"]))

    def across_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _bucket_rows((crossing_hashes(t.translate(_CLEAN).split(b"\n")), 1) for b in batches for t in b["text"])

    texts = docs.where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    within = lines.select(F.col("line").cast("binary").alias("line"), "n").mapInPandas(of_lines, "bucket int, n bigint")
    crossing = texts.where(F.contains("text", F.lit("\n"))).select(F.col("text").cast("binary").alias("text"))
    counted = within.union(crossing.mapInPandas(across_lines, "bucket int, n bigint")).groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # at most one row per bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight: 1000 times the log ratio of its shares, rounded down.

    Each bucket counts once more than it occurs, so that none has a share of zero.
    """
    s_total, t_total = int(source.sum()) + len(source), int(target.sum()) + len(target)
    pairs = zip(source.tolist(), target.tolist())
    return np.array([floor(1000 * log((t + 1) * float(s_total) / ((s + 1) * float(t_total)))) for s, t in pairs], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every row of ``docs`` (doc_id, text); null texts have no words."""

    def total(hashes: list[int]) -> int:
        return int(gains[np.array(hashes, np.int64) % len(gains)].sum())

    def weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[bytes, tuple[int, int]] = {}
            found = []
            for text in batch["text"]:
                lines = (text or b"").translate(_CLEAN).split(b"\n")
                for line in lines:
                    if line not in known:
                        words = line.split()
                        known[line] = len(words), total(run_hashes(words))
                n = sum(known[line][0] for line in lines)
                found.append((n, sum(known[line][1] for line in lines) + total(crossing_hashes(lines))))
            n_words, weight = np.array(found, np.int64).reshape(-1, 2).T
            n_features = n_words + np.maximum(n_words - 1, 0) + np.maximum(n_words - 2, 0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words, "n_features": n_features, "weight": weight})

    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("binary").alias("text"))
    weighed = texts.mapInPandas(weights, "doc_id string, n_words bigint, n_features bigint, weight bigint")
    return weighed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def noise(key: Column, seed: int = SEED) -> Column:
    """Gumbel noise times 1000, rounded down; the same key always draws the same."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draws ``percent`` of the documents (doc_id, text) so that they resemble the texts of ``target``.

    Returns one row per row of ``docs``: doc_id, n_words, n_features, weight,
    score, and rank (1, 2, 3... among those drawn, by falling score and then
    by doc_id; null for the others).  Only documents of at least ``min_words``
    words can be drawn, and the share is of their number.  Null and empty
    texts have weight 0.  Rows that share an id are drawn on their own; a null
    id comes before all others.  Without target texts every bucket's share in
    the target is the same.
    """
    gains = bucket_gains(count_features(docs), count_features(target))
    scored = stored(weigh(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "weights")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = rank_within_groups(scored.withColumns({"_eligible": eligible, "_falling": -F.col("score")}), "_eligible", ["_falling", "doc_id"])
    rank = F.when(F.col("_eligible") & (F.col("rank_in_group") <= drawn), F.col("rank_in_group"))
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
