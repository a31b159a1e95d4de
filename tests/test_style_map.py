"""The map of texts against a dense principal component analysis, and on stores without variance."""

import numpy as np
import pytest

from helpers import rows
from quillmark import jobs
from quillmark.operators.features import stack_features
from quillmark.plans.style_map import map_text_styles
from quillmark.schemas import METRIC_RECORDS_SCHEMA


def record(author, number, words):
    """A made-up record with a top-word list and no other features."""
    values = {"author": author, "record_no": number, "vocabulary_size": 5, "text_length": 50}
    values["prob_distr_of_30"] = None if words is None else [{"word": w, "prob": p} for w, p in words.items()]
    return tuple(values.get(f.name) for f in METRIC_RECORDS_SCHEMA)


def test_map_keeps_the_most_variance(spark, odd):
    store = jobs.compact_feature_store(spark, odd)
    got = {(r["author"], r["record_no"]): (r["x"], r["y"]) for r in jobs.map_text_styles(spark, odd).collect()}
    texts = sorted((r["author"], r["record_no"]) for r in store.where("text_length > 0").collect())
    assert sorted(got) == texts
    used = rows(stack_features(store).where("feature = 'prob_distr_of_30'"))
    keys = {k: i for i, k in enumerate(sorted({r["key"] for r in used}))}
    points = np.zeros((len(texts), len(keys)))
    at = {t: i for i, t in enumerate(texts)}
    for r in used:
        points[at[r["author"], r["record_no"]], keys[r["key"]]] = r["value"]
    placed = np.array([got[t] for t in texts])
    largest = np.linalg.eigvalsh(np.cov(points.T, bias=True))[:-3:-1]
    assert placed.var(axis=0) == pytest.approx(largest, rel=0.01)
    assert np.abs(placed.mean(axis=0)).max() < 1e-9
    assert abs(np.cov(placed.T, bias=True)[0, 1]) < 0.01 * largest[1]
    apart = np.linalg.norm(points[:, None] - points[None], axis=2)
    assert np.all(np.linalg.norm(placed[:, None] - placed[None], axis=2) <= apart + 1e-9)


@pytest.mark.parametrize(
    "lists, expected",
    [
        ([], []),
        ([None, {}], [(0, 0), (0, 0)]),
        ([{"a": 0.5, "b": 0.1}] * 3, [(0, 0)] * 3),
        ([{"a": 0.5}, {"a": 0.1}, None], [(0.3, 0), (0.1, 0), (0.2, 0)]),
    ],
)
def test_map_without_variance(spark, lists, expected):
    store = spark.createDataFrame([record("A", n, words) for n, words in enumerate(lists)], METRIC_RECORDS_SCHEMA)
    got = [(abs(r["x"]), abs(r["y"])) for r in map_text_styles(store).orderBy("record_no").collect()]
    assert got == [pytest.approx(e, abs=1e-9) for e in expected]
