"""A two-dimensional map of the store: texts that use words alike lie close together.

Every text is a point with one coordinate per word of the store's top-word
lists, and the map shows the points from the side where they differ most
(principal component analysis, without rescaling).

Plan: the texts are read once to sum the products of each two words of a list,
which pre-aggregates on the map side.  The two directions are then found by
subspace iteration on that table of word pairs, which grows with the
vocabulary and not with the texts.  Spark's driver sees only sums over all words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.functions.plan import join_lookup, materialize
from quillmark.operators.features import profiled, with_terms
from quillmark.schemas import WORD_DISTRIBUTION

# Directions refined together: more than the two wanted ones make these converge sooner.
BLOCK = 6
# The two variances are found to this share of themselves.
TOLERANCE = 0.002
# A variance below this share of the mean squared length of the points is rounding error.
NO_VARIANCE = 1e-12
MAX_STEPS = 500


def _combined(prefix: str, weights: np.ndarray, name: str) -> list[Column]:
    """One column per column of ``weights``: the columns ``prefix0, prefix1, ...`` added up with these weights."""
    return [
        sum((F.col(f"{prefix}{i}") * float(w) for i, w in enumerate(column)), F.lit(0.0)).alias(f"{name}{j}")
        for j, column in enumerate(weights.T)
    ]


def _products(words: DataFrame, *pairs: tuple[list[str], list[str]]) -> list[np.ndarray]:
    """For each pair of lists of columns, the matrix of their sums of products over all ``words``."""
    sums = [F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for left, right in pairs for a in left for b in right]
    values = iter(words.agg(F.array(*sums).alias("sums")).first()["sums"])
    return [np.array([[next(values) for _ in right] for _ in left]) for left, right in pairs]


def _orthonormal(gram: np.ndarray) -> np.ndarray:
    """Weights that turn columns with these products into perpendicular ones of length 1, or 0 where none is left."""
    squares, vectors = np.linalg.eigh(gram)
    kept = squares > 1e-12 * max(squares.max(), 0.0)
    return vectors * np.where(kept, 1 / np.sqrt(np.where(kept, squares, 1.0)), 0.0)


def main_directions(lists: DataFrame, n: int) -> tuple[DataFrame, np.ndarray]:
    """``(key, u0, u1)``, the two directions along which the ``n`` lists vary most, and where their mean lies on each."""
    pair = lists.select("words", F.explode("words").alias("a")).select("a", F.explode("words").alias("b"))
    moments = materialize(
        pair.groupBy(F.col("a.key").alias("key"), F.col("b.key").alias("other"))
        .agg((F.sum(F.col("a.value") * F.col("b.value")) / n).alias("moment"))
    )
    means = lists.select(F.inline("words")).groupBy("key").agg((F.sum("value") / n).alias("mean"))
    squares = moments.where("key = other").select("key", "moment")
    v, z = ([f"{name}{i}" for i in range(BLOCK)] for name in "vz")
    # Any start will do; words that vary more weigh more in it.
    start = [(F.col("moment") * (F.xxhash64("key", F.lit(i)) / float(1 << 63))).alias(c) for i, c in enumerate(z)]
    words = materialize(means.join(squares, "key").select("key", "mean", "moment", *start))
    least = NO_VARIANCE * (words.agg(F.sum("moment")).first()[0] or 0.0)
    gram, centre = _products(words, (z, z), (["mean"], z))
    for step in range(MAX_STEPS):
        weights = _orthonormal(gram)
        centre = (centre @ weights)[0]
        block = words.select("key", "mean", *_combined("z", weights, "v"))
        moved = moments.join(block.select(F.col("key").alias("other"), *v), "other").groupBy("key").agg(*[F.sum(F.col("moment") * F.col(c)).alias(c.replace("v", "z")) for c in v])
        centred = [(F.col(c) - F.col("mean") * float(m)).alias(c) for c, m in zip(z, centre)]
        words = materialize(block.join(moved, "key").select("key", "mean", *v, *centred))
        inner, gram, next_centre = _products(words, (v, z), (z, z), (["mean"], z))
        variances, mix = np.linalg.eigh((inner + inner.T) / 2)
        variances, mix = variances[:-3:-1], mix[:, :-3:-1]
        # How far each direction is from one that the covariance only stretches bounds the error of its variance.
        error = np.sqrt(np.maximum(np.einsum("ij,ik,kj->j", mix, gram, mix) - variances**2, 0.0))
        if step and np.all((error <= TOLERANCE * variances) | (variances <= least)):
            mix = mix * (variances > least)
            return words.select("key", *_combined("v", mix, "u")), centre @ mix
        centre = next_centre
    raise ArithmeticError(f"no main directions after {MAX_STEPS} steps")


def map_text_styles(store: DataFrame) -> DataFrame:
    """``(author, record_no, x, y)`` of every non-empty text of ``store`` (one row per stored document).

    x runs along the direction in which the texts' word use varies most, y along
    the one perpendicular to it that keeps most of the rest.  Distances on the
    map are never larger than between the texts' word lists.  A text without a
    list uses no word; infinite shares are left out; where the texts do not
    vary, the position is 0.
    """
    finite = F.filter("terms", lambda t: (t["feature"] == WORD_DISTRIBUTION) & (F.abs(t["value"]) < float("inf")))
    lists = materialize(with_terms(profiled(store), "author", "record_no").select("author", "record_no", finite.alias("words")))
    directions, (x, y) = main_directions(lists, max(lists.count(), 1))
    used = lists.select(F.struct("author", "record_no").alias("text"), F.inline("words"))
    parts = join_lookup(used, directions, ["key"], "text").select("text.*", (F.col("value") * F.col("u0")).alias("x"), (F.col("value") * F.col("u1")).alias("y"))
    # A row of zeros for each text keeps those without words.
    parts = parts.unionByName(lists.select("author", "record_no", F.lit(0.0).alias("x"), F.lit(0.0).alias("y")))
    return parts.groupBy("author", "record_no").agg((F.sum("x") - float(x)).alias("x"), (F.sum("y") - float(y)).alias("y"))
