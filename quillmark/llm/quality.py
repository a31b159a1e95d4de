"""Quality classifier learned from trusted good documents and unlabelled web text.

Positive-unlabelled learning: no document has to be marked as bad.  The
unlabelled text is a mixture of good and bad documents with a known share of
good ones (the class prior), so the risk on bad documents is the risk of
calling unlabelled text good, less what the good part of it contributes.  That
estimate can fall below zero when the model overfits; the non-negative
estimator then steps back instead of following it.

The prior is estimated from the same two samples: where the scores are highest
there are nearly only good documents, so there the unlabelled text is as much
rarer than the trusted text as its good part is smaller.

The inputs describe how a text is written (shares of characters, repeated
words) and what it says (its words and pairs of words, hashed to buckets).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.llm.tables import sample_per_group

# Documents to learn from: about this many trusted ones, and as many unlabelled ones.
SAMPLE_DOCS = 15_000
KEEP_SCORE = 0.3

_PRINTABLE = np.array([c for c in range(33, 127) if not chr(c).isalnum()])
_FORM = 9 + len(_PRINTABLE)
# Buckets of hashed words and pairs of words.
WORD_BUCKETS = 256
FEATURES = _FORM + WORD_BUCKETS
MODEL_SCHEMA = "mean array<double>, scale array<double>, weights array<double>, bias double"


def text_features(text: bytes | None) -> np.ndarray:
    """Shares of characters, repeated words and hashed words in a whole UTF-8 text; zeros for one without words."""
    out = np.zeros(FEATURES, np.float32)
    words = (text or b"").split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n = len(words)
    chars = counts.sum() - counts[9:14].sum() - counts[32]
    repeated = sum(map(bytes.__eq__, words[1:], words[:-1]))
    out[0] = repeated / n
    out[1] = 1 - len(set(words)) / n
    out[2] = counts[65:91].sum() / chars
    out[3] = counts[48:58].sum() / chars
    out[4] = counts[128:].sum() / chars
    out[5] = min(chars / n, 50.0) / 50
    out[6] = np.log1p(n) / 20
    out[7] = 1 / n
    out[8] = counts[10] / n
    out[9:_FORM] = counts[_PRINTABLE] / n
    words = text.lower().split()
    hashes = list(map(crc32, words))
    hashes += map(crc32, words[1:], hashes)
    out[_FORM:] = np.bincount(np.array(hashes, np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS) / n
    # Roots spread the small shares, where good and bad documents differ.
    return np.sqrt(out)


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_nonnegative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02) -> QualityModel:
    """Minimises the non-negative unbiased risk with logistic loss by Adam on all rows at once.

    ``prior`` is the share of good documents among the unlabelled ones.  The
    fewer rows there are, the more large weights cost.  Without trusted or unlabelled rows every document scores ``prior``.
    """
    prior = float(np.clip(prior, 0.01, 0.99))
    if not len(positive) or not len(unlabelled):
        width = FEATURES if not len(positive) else positive.shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), float(np.log(prior / (1 - prior))))
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, mixed = (np.clip((x - mean) / scale, -8, 8) for x in (positive, unlabelled))
    # The samples stay in single precision, which halves what the fit holds; the weights are in double.
    good, mixed = (np.hstack([x, np.ones((len(x), 1))], dtype=np.float32) for x in (good, mixed))
    w = np.zeros(good.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margins = ((x @ w.astype(np.float32)).astype(float) for x in (good, mixed))
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(m, -30, 30))) for m in margins)
        bad_risk = -np.log1p(-p_mixed + 1e-12).mean() + prior * np.log1p(-p_good + 1e-12).mean()
        bad_slope = p_mixed.astype(np.float32) @ mixed / len(mixed) - prior * (p_good.astype(np.float32) @ good) / len(good)
        good_slope = -prior * ((1 - p_good).astype(np.float32) @ good) / len(good)
        slope = (good_slope + bad_slope if bad_risk >= 0 else -bad_slope) + np.append(w[:-1], 0) / len(mixed)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good documents among the unlabelled ones, from samples of both (0.5 if either has under two rows).

    One half of the rows teaches a model to tell them apart, the other half is
    scored, and then the other way round.  Above any score, the unlabelled share
    divided by the trusted share is at least the prior; the least such quotient
    is taken where enough rows lie above the score to trust it.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    # Rows may come in an order that means something, so the halves are drawn.
    draw = np.random.default_rng(0)
    positive, unlabelled = (x[draw.permutation(len(x))] for x in (positive, unlabelled))
    found = []
    for half in (0, 1):
        model = fit_nonnegative(positive[half::2], unlabelled[half::2], 0.5)
        good, mixed = (np.sort(model.score(x[1 - half :: 2])) for x in (positive, unlabelled))
        above_good = 1 - np.arange(len(good)) / len(good)
        above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
        # How far shares of samples of this size may be from the truth, at 90 % confidence.
        doubt = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(mixed))
        best = np.argmin((above_mixed + doubt) / above_good)
        found.append(min(above_mixed[best] / above_good[best], 1.0))
    return float(np.mean(found))


def _features(text: Column) -> Column:
    @F.pandas_udf("array<float>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(text_features, na_action=None)

    return of(text.cast("binary"))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learns the classifier from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), in a task of its own.

    Trusted documents are those whose labels all say 1; other labels are not
    used.  The unlabelled text is a sample of all of ``docs``, whatever its
    labels.  Both samples hold about ``sample_docs`` documents, so fitting costs
    the same at any corpus size.  Null ids and null labels are ignored.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("q"))
    trusted = marks.where("q = 1").join(docs.select("doc_id").distinct(), "doc_id", "left_semi")

    def sample(ids: DataFrame, is_trusted: bool) -> DataFrame:
        # The sample's size is bounded above, so its ids can be sent to every task.
        ids = sample_per_group(ids.withColumn("_all", F.lit(0)), "_all", "doc_id", sample_docs).select("doc_id").distinct()
        rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", _features(F.col("text")).alias("x"))
        # Rows that share an id count once, so that they cannot outgrow the bound.
        return rows.groupBy("doc_id").agg(F.min("x").alias("x")).select(F.lit(is_trusted).alias("trusted"), "doc_id", "x")

    samples = sample(trusted, True).union(sample(docs.where("doc_id is not null").select("doc_id"), False))
    model = samples.repartition(1).sortWithinPartitions("trusted", "doc_id").mapInArrow(_fit, MODEL_SCHEMA).first()
    if model is None:
        nothing = np.zeros((0, FEATURES), np.float32)
        return fit_nonnegative(nothing, nothing, estimate_prior(nothing, nothing))
    return QualityModel(*(np.array(model[name]) for name in ("mean", "scale", "weights")), model["bias"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the model of the samples' rows (trusted, doc_id, x)."""
    parts = {True: [np.zeros((0, FEATURES), np.float32)], False: [np.zeros((0, FEATURES), np.float32)]}
    for batch in batches:
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        rows = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
        for kind, held in parts.items():
            held.append(rows[trusted == kind])
    positive, unlabelled = (np.concatenate(parts.pop(kind)).astype(float) for kind in (True, False))
    model = fit_nonnegative(positive, unlabelled, estimate_prior(positive, unlabelled))
    arrays = [pa.array([np.asarray(value, float).tolist()]) for value in (model.mean, model.scale, model.weights)]
    yield pa.RecordBatch.from_arrays([*arrays, pa.array([float(model.bias)])], names=["mean", "scale", "weights", "bias"])


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability, from 0 to 1, that a text is good; null counts as empty."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([text_features(t) for t in texts])) if len(texts) else [], dtype="float64")

    return of(text.cast("binary"))


def keep_good(docs: DataFrame, model: QualityModel, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The documents that score at least ``keep_score``, with their columns unchanged."""
    return docs.where(quality_score(F.col("text"), model) >= keep_score)
