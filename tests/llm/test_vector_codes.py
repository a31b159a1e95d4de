"""Vector codes against a brute-force version, and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillmark.llm import vector_codes
from quillmark.llm.vector_codes import compress_vectors, decode, encode, learn_codebooks, nearest_entries, whole_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def brute_force(rows):
    """codes, errors and final codebooks of (vec_id, vector), by comparing every part with every entry."""
    rows = sorted(rows)
    parts = [np.array_split(np.floor(4096 * np.array(v, np.float64)).astype(int), 8) for _, v in rows]
    books = [[p[k] for p in parts[:16]] for k in range(8)]

    def nearest(part, book):
        distances = [int(((part - e) ** 2).sum()) for e in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(6):
        for k, book in enumerate(books):
            owner = [nearest(p[k], book)[0] for p in parts]
            for e in range(len(book)):
                mine = [p[k] for p, o in zip(parts, owner) if o == e]
                if mine:
                    book[e] = np.array([math.floor(int(c) / len(mine)) for c in np.sum(mine, axis=0)])
    found = [[nearest(p[k], books[k]) for k in range(8)] for p in parts]
    return {i: ("".join(f"{e:02x}" for e, _ in f), sum(d for _, d in f)) for (i, _), f in zip(rows, found)}, books


def test_search_finds_the_nearest_entry():
    draw = np.random.default_rng(1)
    for span in (3, 1000):  # a small span makes many ties and equal entries
        rows, book = draw.integers(-span, span, (500, 4)), draw.integers(-span, span, (16, 4))
        distances = ((rows[:, None] - book[None]) ** 2).sum(axis=2)
        best, distance = nearest_entries(rows, book)
        assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


@pytest.mark.parametrize("broadcast", [True, False])
def test_equals_brute_force(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(vector_codes, "fits_broadcast", lambda df: False)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 16))
    rows = [(i * 3, [float(np.float32(x)) for x in centres[i % 20] + draw.normal(size=16) / 9], [None, 1, 2][i % 3]) for i in range(200)]
    odd = [(1, None, 1), (2, [1.0, None] * 8, 1), (4, [float("nan")] * 16, 1), (5, [float("inf")] * 16, None)]
    table = spark.createDataFrame([(*r, "c") for r in rows + odd], SCHEMA)
    expected, books = brute_force([r[:2] for r in rows])
    errors = {label: sum(expected[i][1] for i, _, other in rows if other == label) for label in (None, 1, 2)}
    got = {r["vec_id"]: r for r in compress_vectors(table).collect()}
    assert {i: (r["code"], r["error"]) for i, r in got.items()} == expected
    assert {i: r["label_error"] for i, r in got.items()} == {i: errors[label] for i, _, label in rows}
    learned = learn_codebooks(whole_vectors(table))
    assert (learned.entries == np.array(books)).all()
    assert {r["codebooks_sha256"] for r in got.values()} == {learned.digest()}
    # A code stands for a vector near its own.
    i, vector, _ = rows[7]
    assert np.linalg.norm(decode(got[i]["code"], learned) - vector) == pytest.approx(math.sqrt(expected[i][1]) / 4096, abs=0.01)


def test_odd_rows(spark):
    rows = [(1, [0.5] * 8, 1), (1, [0.5] * 8, 1), (None, [0.25] * 3, None), (2, [], None), (3, [1e30] * 9, 2)]
    got = compress_vectors(spark.createDataFrame([(*r, "c") for r in rows], SCHEMA)).collect()
    assert len(got) == 5 and {r["error"] for r in got} == {0}
    few = spark.createDataFrame([(*rows[0], "c")], SCHEMA)
    assert [r["code"] for r in encode(whole_vectors(few), learn_codebooks(whole_vectors(few))).collect()] == ["00" * 8]
    assert compress_vectors(few.where(F.lit(False))).count() == 0
