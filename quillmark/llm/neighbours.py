"""Near-duplicate vectors by neighbour descent.

Every vector keeps a short list of its nearest neighbours.  Lists start from
vectors that fall on the same side of random planes, and improve by comparing
the neighbours of each vector with one another, until nothing changes.  Links
of at least the wanted similarity form groups.

A list that is full of such links may miss others.  It is enlarged by the
vector's whole group, and the search goes on for its nearest neighbours outside
that group, until the last one is less alike than wanted.  A sample of vectors
is compared with all others to audit how many links lie within groups, and the
search also goes on until enough do.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmark.llm.components import connected_components
from quillmark.llm.tables import stored

MIN_SIMILARITY = 0.9
LIST_SIZE = 10
# Neighbours less alike than this are not listed: they do not lead to near duplicates.
LEAST_SIMILARITY = 0.6
# Vectors compared at once in a task.
BLOCK_VECTORS = 1_000
CELL_VECTORS = 200
TABLES_PER_ROUND = 8
# Searches before giving up; those that enlarge lists join at least half of the groups that have links left.
MAX_ROUNDS = 60
AUDIT_VECTORS = 300
MIN_RECALL = 0.98
# The audit passes over links this close to the wanted similarity: rounding decides them.
ROUNDING = 1e-9
_PAIRS = "a bigint, b bigint, similarity double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _compare_group(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds each vector's nearest neighbours among the vectors given, outside its own component."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, components, vectors = group["id"].to_numpy(), group["component"].to_numpy(), _matrix(group["vector"])
        alike = np.clip(vectors @ vectors.T, -1, 1)
        alike[components[:, None] == components[None, :]] = -2
        size = min(LIST_SIZE, len(ids) - 1)
        best = np.argpartition(-alike, size - 1, axis=1)[:, :size] if size > 0 else np.zeros((len(ids), 0), int)
        rows = np.repeat(np.arange(len(ids)), max(size, 0))
        found = pd.DataFrame({"a": ids[rows], "b": ids[best.ravel()], "similarity": alike[rows, best.ravel()]})
        return found[found["similarity"] >= least]

    return compare


def _listed(pairs: DataFrame) -> DataFrame:
    """The nearest neighbours of each vector among ``pairs``."""
    order = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    best = pairs.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
    return best.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= LIST_SIZE).drop("nth")


def _first_lists(vectors: DataFrame, count: int, width: int, seed: int, least: float) -> DataFrame:
    """Neighbours among vectors on the same side of random planes, in several tables."""
    bits = max(0, math.ceil(math.log2(max(1, count) / CELL_VECTORS)))
    planes = np.random.default_rng(seed).standard_normal((TABLES_PER_ROUND, width, max(1, bits)))

    @F.pandas_udf("array<bigint>")
    def cells(rows: pd.Series) -> pd.Series:
        sides = np.einsum("nd,tdb->ntb", _matrix(rows), planes) > 0
        found = (sides * (1 << np.arange(sides.shape[2]))).sum(axis=2) if bits else np.zeros(sides.shape[:2], int)
        return pd.Series(list(found.astype(np.int64)))

    placed = vectors.select("id", "component", "vector", F.posexplode(cells("vector")).alias("table", "cell"))
    # A dense cell is dealt into parts; members of a dense group still meet enough of their own there.
    sizes = placed.groupBy("table", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("parts"))
    placed = placed.join(sizes, ["table", "cell"]).withColumn("part", F.pmod(F.xxhash64("id", "table", F.lit(seed)), F.col("parts")))
    return placed.groupBy("table", "cell", "part").applyInPandas(_compare_group(least), _PAIRS)


def _descend(lists: DataFrame, ways: DataFrame | None, vectors: DataFrame, least: float) -> DataFrame:
    """One round: compares the neighbours of each vector, in both directions, with one another.

    ``ways`` are neighbours from earlier searches: they lead on, but are not listed again.
    """
    pairs = lists if ways is None else lists.union(ways)
    back = _listed(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "similarity"))
    members = pairs.select("a", "b").union(back.select("a", "b")).union(pairs.select("a", "a")).distinct()
    members = members.select(F.col("a").alias("hub"), F.col("b").alias("id")).join(vectors, "id")
    found = members.groupBy("hub").applyInPandas(_compare_group(least), _PAIRS)
    return stored(_listed(found.union(lists)), "neighbours")


def _state(lists: DataFrame) -> tuple:
    return tuple(lists.agg(F.count(F.lit(1)), F.round(F.coalesce(F.sum("similarity"), F.lit(0.0)), 3)).first())


def _recall(placed: DataFrame, count: int, min_similarity: float) -> float:
    """The share of their near neighbours that sampled vectors have in their own component, on average.

    ``placed`` has (id, vector, component).  All neighbours count, however many a vector has.
    """
    chosen = placed.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1 << 30)) < (AUDIT_VECTORS << 30) / max(1, count))
    asked = chosen.toPandas()
    if asked.empty:
        return 1.0
    ids, components, matrix = asked["id"].to_numpy(), asked["component"].to_numpy(), _matrix(asked["vector"])

    def compare(batches):
        for batch in batches:
            near = _matrix(batch["vector"]) @ matrix.T >= min_similarity + ROUNDING
            near &= batch["id"].to_numpy()[:, None] != ids[None, :]
            had = near & (batch["component"].to_numpy()[:, None] == components[None, :])
            yield pd.DataFrame({"id": ids, "near": near.sum(axis=0), "had": had.sum(axis=0)})

    found = placed.mapInPandas(compare, "id bigint, near bigint, had bigint").groupBy("id")
    shares = found.agg((F.sum("had") / F.nullif(F.sum("near"), F.lit(0))).alias("share"))
    return shares.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def _groups(points: DataFrame, count: int, width: int, min_similarity: float) -> DataFrame:
    """(id, component) of the vectors that have links.

    Every search lists the nearest neighbours outside a vector's component, which at first is the vector itself.
    """
    least = min(LEAST_SIMILARITY, min_similarity)
    asked, links, ways, recall = points.withColumn("component", F.col("id")), None, None, 0.0
    for seed in range(MAX_ROUNDS):
        lists = stored(_listed(_first_lists(asked, count, width, seed, least)), "neighbours")
        state = None
        while state != (state := _state(lists)):
            lists = _descend(lists, ways, asked, least)
        near = lists.where(F.col("similarity") >= min_similarity)
        links = near.select("a", "b") if links is None else links.union(near.select("a", "b"))
        groups = stored(connected_components(links).withColumnRenamed("node", "id"), "vector-groups")
        placed = stored(points.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed-vectors")
        ways = lists if ways is None else stored(_listed(ways.union(lists)), "neighbours")
        # A link between two vectors is missed only if both lists are full, for otherwise one of them has it.
        full = near.groupBy(F.col("a").alias("id")).count().where(F.col("count") >= LIST_SIZE).select("id")
        crowded = stored(placed.join(full, "id"), "crowded-vectors")
        if crowded.select("component").distinct().limit(2).count() > 1:
            asked = crowded
            continue
        recall = _recall(placed, count, min_similarity)
        if recall >= MIN_RECALL:
            return groups
        asked = placed
    raise RuntimeError(f"After {MAX_ROUNDS} searches the last audit found {recall:.3f} of the links, fewer than {MIN_RECALL}")


def near_duplicate_vectors(table: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Links the vectors of ``table`` (vec_id, embedding) whose cosine is at least ``min_similarity``.

    Returns one row per row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id that links reach, its own included) and
    kept (whether that is the row itself).  Vectors that are null, empty, zero, or hold
    null or non-finite components link with nothing.  Vectors link only with those of their own
    length; each length that occurs is searched in turn.  Equal vectors are compared as one and count each.
    """
    raw = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = raw.withColumn("length", F.when(F.size("vector") > 0, length))
    usable = (F.col("length") > 0) & (F.col("length") < F.lit(float("inf"))) & ~F.isnan("length")
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x / F.col("length")))).drop("length")
    rows = stored(rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    # Equal vectors share an id of their own, so null and repeated row ids do no harm.
    vectors = rows.where("key is not null").groupBy("key").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    vectors = stored(vectors.select(F.col("key").alias("id"), "vector", "copies"), "distinct-vectors")
    groups = None
    for width, count in sorted(map(tuple, vectors.groupBy(F.size("vector")).count().collect())):
        found = _groups(vectors.where(F.size("vector") == width).select("id", "vector"), count, width, min_similarity)
        groups = found if groups is None else groups.union(found)
    links = _links_in_groups(vectors, groups, min_similarity) if groups is not None else None
    return _named(rows, vectors, groups, links)


def _links_in_groups(vectors: DataFrame, groups: DataFrame, min_similarity: float) -> DataFrame:
    """(id, links): the rows linked to each vector, from comparing all members of its group.

    A large group is cut into blocks, and each pair of blocks is a task of its own.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks"))
    members = groups.join(sizes, "component").join(vectors, "id")
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "vector", "copies")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left = group[group["own"] == group["i"]]
        right = group[group["own"] == group["j"]]
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "links": []})
        near = _matrix(left["vector"]) @ _matrix(right["vector"]).T >= min_similarity
        if group["i"].iloc[0] == group["j"].iloc[0]:
            np.fill_diagonal(near, False)
            return pd.DataFrame({"id": left["id"], "links": near @ right["copies"].to_numpy()})
        sides = [(left, near @ right["copies"].to_numpy()), (right, near.T @ left["copies"].to_numpy())]
        return pd.concat([pd.DataFrame({"id": side["id"], "links": n}) for side, n in sides])

    return members.groupBy("component", "i", "j").applyInPandas(compare, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))


def _named(rows: DataFrame, vectors: DataFrame, groups: DataFrame | None, links: DataFrame | None) -> DataFrame:
    """Carries links and groups of distinct vectors back to the rows."""
    if groups is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    firsts = rows.where("key is not null").groupBy(F.col("key").alias("id")).agg(F.min("vec_id").alias("first"))
    known = vectors.select("id", "copies").join(firsts, "id").join(groups, "id", "left").join(links, "id", "left")
    known = known.withColumn("component", F.coalesce("component", "id"))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = known.join(smallest, "component").select(
        F.col("id").alias("key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    named = rows.join(known, "key", "left").withColumn("component_id", F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
    return named.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
