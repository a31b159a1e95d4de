"""Compresses vectors to short codes (product quantisation).

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in the codebook of its place.  The codebooks are learned from
all vectors in a few rounds of k-means.  All arithmetic is on whole numbers,
so results do not depend on the order of the rows.

The nearest entry is found by Orchard's search.  For every entry the others
are listed by distance.  A search walks the list of the best entry so far,
moves to the list of a better one when it meets it, and ends where the list is
more than twice as far from the entry as the vector is: nothing beyond can be
nearer.  Entries already compared are marked and passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.functions.plan import default_salt_buckets, fits_broadcast, replicate, salt_of
from quillmark.llm.tables import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Steps per unit of a component.
SCALE = 4096
# Scaled components are held to this size (values to 4096), so that sums of squares fit 64 bits.
MOST = 2**24
# Vectors searched at once: bounds the memory of a task.
BLOCK_VECTORS = 2_000


@dataclass(frozen=True)
class Codebooks:
    """The entries of each part's codebook: ``entries[part, entry, component]``."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def cut(self, vectors: pd.Series) -> np.ndarray:
        """Vectors as ``[part, vector, component]``; shorter ones end in zeros."""
        rows = np.zeros((len(vectors), self.width), np.int64)
        for row, vector in zip(rows, vectors):
            row[: len(vector)] = vector
        return rows.reshape(len(rows), len(self.entries), self.entries.shape[2]).transpose(1, 0, 2)

    def digest(self) -> str:
        """The SHA-256 of all components as decimal numbers, by part, entry and position."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each row and its squared distance; ties to the lower number."""

    def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return ((a - b) ** 2).sum(axis=-1)

    apart = squared(book[:, None], book[None])
    lists = np.argsort(apart, axis=1, kind="stable")
    best, distance = np.zeros(len(rows), np.int64), squared(rows, book[0])
    marked = np.zeros((len(rows), len(book)), bool)
    marked[:, 0] = True
    place = np.zeros(len(rows), np.int64)
    searching = np.arange(len(rows))
    while len(searching):
        entry = lists[best[searching], place[searching]]
        # Twice as far is four times the square.
        within = apart[best[searching], entry] <= 4 * distance[searching]
        searching, entry = searching[within], entry[within]
        place[searching] += 1
        new = ~marked[searching, entry]
        row, entry = searching[new], entry[new]
        marked[row, entry] = True
        found = squared(rows[row], book[entry])
        better = (found < distance[row]) | ((found == distance[row]) & (entry < best[row]))
        row = row[better]
        best[row], distance[row], place[row] = entry[better], found[better], 0
        searching = searching[place[searching] < len(book)]
    return best, distance


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is complete and finite, with its components as whole numbers of 1/4096."""

    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    def scaled(x):
        return F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(MOST))), F.lit(-float(MOST)))).cast("int")

    kept = vectors.where(F.col(column).isNotNull()).where(F.forall(column, finite))
    return kept.withColumn(column, F.transform(column, scaled))


def learn_codebooks(
    whole: DataFrame, key: str = "vec_id", column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks:
    """Learns the codebooks of ``whole`` vectors (see ``whole_vectors``).

    They start from the vectors with the smallest keys (nulls last; equal keys
    by their components).  Each round assigns every part to its nearest entry and
    replaces each entry by the mean of its parts, rounded down; an entry
    without parts stays.
    """
    first = whole.orderBy(F.asc_nulls_last(key), column).select(column).limit(entries).toPandas()[column]
    longest = whole.agg(F.max(F.size(column))).first()[0] or 0
    books = Codebooks(np.zeros((parts, 0, -(-longest // parts)), np.int64))
    books = Codebooks(books.cut(first))

    def add_up(books: Codebooks):
        def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Beside the sums, a last column counts the parts.
            sums = np.zeros((*books.entries.shape[:2], books.entries.shape[2] + 1), np.int64)
            for batch in batches:
                for at in range(0, len(batch), BLOCK_VECTORS):
                    for part, rows in enumerate(books.cut(batch[column].iloc[at : at + BLOCK_VECTORS])):
                        nearest, _ = nearest_entries(rows, books.entries[part])
                        np.add.at(sums[part], nearest, np.column_stack([rows, np.ones(len(rows), np.int64)]))
            used = np.flatnonzero(sums)
            yield pd.DataFrame({"cell": used, "total": sums.ravel()[used]})

        return totals

    for _ in range(rounds if len(first) else 0):
        # The sums are as many as the codebooks' components, whatever the number of vectors.
        totals = whole.select(column).mapInPandas(add_up(books), "cell bigint, total bigint").groupBy("cell").agg(F.sum("total").alias("total"))
        shape = (*books.entries.shape[:2], books.entries.shape[2] + 1)
        sums = np.zeros(shape, np.int64)
        found = totals.toPandas()
        sums.ravel()[found["cell"].to_numpy(np.int64)] = found["total"]
        counts = sums[:, :, -1:]
        books = Codebooks(np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books.entries))
    return books


def encode(whole: DataFrame, books: Codebooks, column: str = "embedding") -> DataFrame:
    """Replaces each vector by ``code`` (an entry number per part, in two hex digits) and ``error``.

    ``error`` is the squared distance, in whole numbers, between the vector and what its code stands for.
    Columns of these names are replaced.
    """
    others = [f.name for f in whole.schema.fields if f.name not in (column, "code", "error")]

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                block = batch.iloc[at : at + BLOCK_VECTORS]
                found = [nearest_entries(rows, book) for rows, book in zip(books.cut(block[column]), books.entries)]
                code = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
                yield block[others].assign(code=[c.tobytes().hex() for c in code], error=sum(d for _, d in found))

    schema = whole.select(*[F.col(f"`{name}`") for name in others]).schema.add("code", "string").add("error", "long")
    return whole.mapInPandas(codes, schema)


def decode(code: str, books: Codebooks) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books.entries, bytes.fromhex(code))]) / SCALE


def with_group_error(encoded: DataFrame, group: str) -> DataFrame:
    """Adds ``<group>_error``: the errors of all rows with the same value of ``group`` (nulls together) added up."""
    name = f"{group}_error"
    sums = stored(encoded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(name)), "group-errors")
    same = F.col(group).eqNullSafe(F.col("_group"))
    if fits_broadcast(sums):
        return encoded.join(F.broadcast(sums), same).drop("_group")
    # A large group spreads over several tasks.
    buckets = default_salt_buckets(encoded.sparkSession)
    salted = encoded.withColumn("_salt", salt_of(F.col("code"), buckets))
    sums = replicate(sums, buckets, "_bucket")
    return salted.join(sums, same & (F.col("_salt") == F.col("_bucket"))).drop("_group", "_salt", "_bucket")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes for the vectors of ``vectors`` (vec_id, embedding, label).

    Returns vec_id, code, error, label_error and codebooks_sha256, one row per
    row whose vector is complete and finite.  Shorter vectors count as if they
    ended in zeros.  With fewer vectors than a codebook has entries, there are
    as many entries as vectors; without vectors there are no rows.
    """
    whole = stored(whole_vectors(vectors.select("vec_id", "label", "embedding")), "whole-vectors")
    books = learn_codebooks(whole)
    encoded = with_group_error(stored(encode(whole, books), "vector-codes"), "label")
    return encoded.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
