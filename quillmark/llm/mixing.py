"""Mixes the sources of a corpus to target weights that change during training.

Each source has a weight schedule over training progress (0 to 1).  The
integral of its schedule is its share of the mix; the running integral,
scaled to the words the source contributes, says how many of its words are
due by any moment.  Turning that curve around gives every document the
moment when it is due, and sorting by it gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# Parts that a source's documents are numbered in, so that a large source spreads over many tasks.
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def repeating_schedule(docs: DataFrame, phases: Sequence[Sequence[tuple[float, float]]]) -> DataFrame:
    """A schedule that deals ``phases`` to the sources in turn.

    Sources are ordered by code point, null last.  ``phases`` holds one
    schedule per turn: (start, weight) pairs, each weight holding until the
    next start.  Returns (source, start, weight).
    """
    turns = F.array(*[F.array(*[F.struct(F.lit(float(s)).alias("start"), F.lit(float(w)).alias("weight")) for s, w in p]) for p in phases])
    # One row per source, however many documents there are.
    ranked = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    return ranked.select("source", F.inline(F.get(turns, F.col("rank") % len(phases))))


def source_plan(sizes: DataFrame, schedule: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What each source gives to a mix as large as the corpus.

    ``sizes`` has (source, source_size).  Words are shared by the integral of
    each source's weights.  A source gives at most ``max_repeats`` times its
    words; what it cannot give is shared among the others by weight.  Returns
    the rows of ``sizes`` with ``target`` and ``phases``, the steps of the
    source's running integral.  A source without a schedule gives nothing.
    """
    by_start = Window.partitionBy("source").orderBy("start")
    steps = schedule.withColumn("until", F.coalesce(F.lead("start").over(by_start), F.lit(1.0))).withColumn(
        "area", F.col("weight") * (F.col("until") - F.col("start"))
    )
    steps = steps.withColumn("before", F.sum("area").over(by_start) - F.col("area"))
    steps = steps.groupBy(F.col("source").alias("_source")).agg(
        F.sum("area").alias("weight"), F.sort_array(F.collect_list(F.struct("start", "until", "before", "area"))).alias("phases")
    )
    plan = sizes.join(steps, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    plan = plan.withColumn("weight", F.coalesce("weight", F.lit(0.0))).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    # Fill all sources to one level of words per weight.  In the order in which they reach their limit, the level
    # left to the rest after each one is full rises until the final level and falls after it.
    everything = Window.orderBy(F.col("limit") / F.nullif("weight", F.lit(0.0)), F.asc_nulls_last("source"))
    earlier = everything.rowsBetween(Window.unboundedPreceding, -1)
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("limit"))).over(earlier), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rest = F.sum("weight").over(whole) - used
    level = F.when((F.col("weight") > 0) & (rest > 0), (F.sum("source_size").over(whole) - full) / rest)
    plan = plan.withColumn("level", level).withColumn("level", F.max("level").over(whole))
    return plan.withColumn(
        "target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.lit(0.0))
    ).drop("level", "limit")


def mix_sources(docs: DataFrame, schedule: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Plans a training mix as large as the corpus from ``docs`` (source, text and any other columns).

    Returns every row of ``docs`` with these columns:

    - size, source_size: words of the document and of its source;
    - target: words its source should give;
    - taken: words the mix takes of the document, repeats counted;
    - positions: when each pass over the document is due, as training progress;
    - position: the first of these, null if the mix leaves the document out.

    A source's words are taken in a fixed shuffled order, starting over until
    the target is reached; the last document may be taken in part, so the
    words taken equal the rounded target.  No document is passed more than
    ``max_repeats`` times.  Documents without words (null or empty text) are
    never taken.  Repeated rows count each.  Input columns named like a result
    column are replaced.
    """
    results = {"size", "source_size", "target", "taken", "positions", "position"}
    given = [c for c in docs.columns if c not in results]
    order = F.xxhash64(*[F.col(f"`{c}`") for c in given])
    # Under other names meanwhile, no input column clashes with those used here.
    held = [F.col(f"`{c}`").alias(f"given{i}") for i, c in enumerate(given)]
    docs = docs.select(*held, "source", word_count(F.col("text")).alias("size"), order.alias("_order"))
    docs = docs.withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS)))

    parts = docs.groupBy("source", "_bucket").agg(F.sum("size").alias("part"))
    plan = source_plan(parts.groupBy("source").agg(F.sum("part").alias("source_size")), schedule, max_repeats)
    parts = parts.withColumn("part", F.sum("part").over(Window.partitionBy("source").orderBy("_bucket")) - F.col("part"))
    parts = parts.select(F.col("source").alias("_source"), F.col("_bucket").alias("_part"), F.col("part").alias("_before"))
    plan = plan.select(F.col("source").alias("_from"), "source_size", "target", "phases", "weight")
    parts = parts.join(plan, F.col("_source").eqNullSafe(F.col("_from"))).drop("_from")

    within = Window.partitionBy("source", "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    docs = docs.withColumn("_within", F.sum("size").over(within) - F.col("size"))
    docs = docs.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_part")))

    due = F.round("target").cast("bigint")
    whole_passes = F.coalesce(F.floor(due / F.nullif("source_size", F.lit(0))), F.lit(0))
    docs = docs.withColumns({"_due": due, "_start": F.col("_before") + F.col("_within"), "_passes": whole_passes})
    part = F.greatest(F.lit(0), F.least("size", F.col("_due") - F.col("_passes") * F.col("source_size") - F.col("_start")))
    docs = docs.withColumn("taken", (F.col("size") * F.col("_passes") + part).cast("bigint"))
    passes = F.when(F.col("taken") > 0, F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1))

    def moment(nth: Column) -> Column:
        area = (F.col("_start") + nth * F.col("source_size")) / F.col("_due") * F.col("weight")
        step = F.element_at(F.filter("phases", lambda p: (p["area"] > 0) & (p["before"] <= area)), -1)
        return F.transform(F.array(step), lambda p: p["start"] + (area - p["before"]) / p["area"] * (p["until"] - p["start"]))[0]

    docs = docs.withColumn("positions", F.coalesce(F.transform(passes, moment), F.array().cast("array<double>")))
    docs = docs.withColumn("position", F.get("positions", F.lit(0)))
    return docs.select(*[F.col(f"given{i}").alias(c) for i, c in enumerate(given)], "size", "source_size", "target", "taken", "positions", "position")


def training_order(mixed: DataFrame) -> DataFrame:
    """Sorts a mix by position, over many tasks; documents that are left out come last."""
    return mixed.orderBy(F.asc_nulls_last("position"), "doc_id")
