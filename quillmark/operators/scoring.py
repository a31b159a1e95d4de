"""Scoring texts against author profiles and naming the most likely author.

A text's terms are its non-null scalar features (key '') and the entries of
its two distributions.  Each term is compared with the same (feature, key) of
an author's profile by a Gaussian kernel that peaks at 1; a term the profile
lacks scores 0 but still counts.  The score is 100 times the mean over the
text's terms, rounded half to even to 3 decimals, and the best score wins
(ties to the smallest author).  Keys only in the profile are ignored.

Plan: scalar keys and common words are shared by every text and every author,
so the matches of terms and profile rows far outnumber both.  Texts and
authors are therefore dealt to blocks, and each task takes one block of either
and sums its similarities with arrays: no match becomes a row or is shuffled.
Misses add nothing to the sum, and the term count of each text is computed on
its own row beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.plan import (
    BROADCAST_MAX_ROWS,
    fits_broadcast,
    join_lookup,
    materialize,
    salt_of,
)
from quillmark.operators.features import profiled, stack_terms
from quillmark.operators.similarity_sums import APART_SCHEMA, GATHERED_SCHEMA, ODDS_SCHEMA, SUMS_SCHEMA, block_columns, block_sums

SCHEMAS = {"rows": SUMS_SCHEMA, "apart": APART_SCHEMA, "gathered": GATHERED_SCHEMA, "odds": ODDS_SCHEMA}


def similarity(x: Column, mu: Column, sigma: Column) -> Column:
    """exp(-((x - mu) / sigma)^2 / 2); with sigma 0, 1 on an exact match else 0; 0 when unprofiled."""
    distance = (x - mu) / sigma
    return (
        F.when(mu.isNull() | sigma.isNull(), F.lit(0.0))
        .when(sigma == 0, F.when(x == mu, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.exp(-(distance * distance) / 2))
    )


def text_terms(records: DataFrame, id_col: str) -> DataFrame:
    """``(id, n_terms, feature, key, x)`` of the non-empty texts among feature ``records``."""
    return stack_terms(profiled(records), id_col, with_count=True).withColumnRenamed("value", "x")


def candidate_profiles(profiles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Profile rows of the candidate authors that can score above 0."""
    return (
        profiles.join(candidates, "author", "left_semi")
        .where(F.col("mu").isNotNull() & F.col("sigma").isNotNull())
        .select("author", "feature", "key", "mu", "sigma")
    )


def candidate_pairs(texts: DataFrame, candidates: DataFrame, id_col: str = "path") -> DataFrame:
    """``(id, author)``: every non-empty text with every candidate author.

    The result is the full product by definition.  The authors go to every
    task when they fit, and each text's rows follow one another, so that a
    stored result repeats a long id at little cost.
    """
    ids = profiled(texts).select(id_col).distinct()
    authors = materialize(candidates.select("author"))
    return ids.crossJoin(F.broadcast(authors) if fits_broadcast(authors) else authors)


# About how many rows a task of ``match_profile`` makes, and how many texts with a common term share a task.
MATCHED_ROWS_PER_TASK = 10_000_000
TEXTS_PER_PART = 1_000


def match_profile(pairs: DataFrame, terms: DataFrame, profiles: DataFrame, id_col: str = "path") -> DataFrame:
    """``(id, author, feature, key, x, mu, sigma)``: each pair's terms looked up in the profile.

    mu and sigma are null when the author's profile has no such key.  ``pairs``
    has one row per pair.  When it pairs every text with every author, each
    (feature, key) is looked up once per author, not once per text, and only
    terms and lookups are shuffled, never the far larger result.
    """
    profiles = profiles.select("author", "feature", "key", "mu", "sigma")
    terms = terms.select(id_col, "feature", "key", "x")
    texts, authors = (materialize(pairs.select(c).distinct()) for c in (id_col, "author"))
    n_authors = authors.count()
    if pairs.count() < texts.count() * n_authors:
        looked_up = pairs.join(terms, id_col).join(profiles, ["author", "feature", "key"], "left")
        return looked_up.select(id_col, "author", "feature", "key", "x", "mu", "sigma")
    terms = materialize(terms.join(texts, id_col, "left_semi"))
    # A term of many texts is dealt to several parts, each with its own copy of the lookups.
    asked = terms.groupBy("feature", "key").agg(F.ceil(F.count(F.lit(1)) / TEXTS_PER_PART).cast("int").alias("parts"))
    asked = materialize(asked)
    found = asked.crossJoin(authors).join(profiles, ["author", "feature", "key"], "left")
    found = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    dealt = terms.join(asked, ["feature", "key"]).withColumn("part", salt_of(F.col(id_col), F.col("parts"))).drop("parts")
    keys = ["feature", "key", "part"]
    tasks = 1 + terms.count() * n_authors // MATCHED_ROWS_PER_TASK
    # Texts lead and authors follow in the same order each time, which stores well.
    joined = dealt.repartition(tasks, *keys).join(found.repartition(tasks, *keys).hint("merge"), keys)
    return joined.select(id_col, "author", "feature", "key", "x", "mu", "sigma")


def feature_similarity(matched: DataFrame, id_col: str = "path") -> DataFrame:
    """``(id, author, feature, key, similarity)`` for every looked-up term."""
    return matched.select(
        id_col, "author", "feature", "key", similarity(F.col("x"), F.col("mu"), F.col("sigma")).alias("similarity")
    )


def rounded_score(total: Column, n_terms: Column) -> Column:
    return F.bround(F.lit(100.0) * total / n_terms, 3)


# Most texts in a block, about how many (text, author) pairs a block has at least, and blocks for each core.
TEXTS_PER_BLOCK = 32_000
PAIRS_PER_BLOCK = 200_000
BLOCKS_PER_CORE = 3


def similarity_totals(
    terms: DataFrame,
    profiles: DataFrame,
    candidates: DataFrame,
    id_col: str = "path",
    salt_buckets: int | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    top: int | None = None,
    weights: dict[str, float] | None = None,
    form: str = "rows",
    intercept: float = 0.0,
) -> DataFrame:
    """``(id, n_terms, author, total)``: the summed similarity of every text's terms to every candidate's profile.

    Texts are dealt to ``salt_buckets`` blocks and authors to blocks of about
    ``broadcast_max_rows`` profile rows; every two blocks meet in one task, so
    no similarity is ever shuffled.  Numbers stand for texts, authors and terms.
    With ``top``, authors who cannot be among the ``top`` best of a text have no
    row.  ``weights`` says what the terms of each feature count; 1 without it.

    Other forms than "rows" save the rows that a text's authors would take:

    - "apart": ``total`` is an array with the sum of each feature of ``weights``;
    - "gathered": ``(id, n_terms, totals)``, with the list (author, total) of each text, by author;
    - "odds": one more column ``odds``, which adds up to the summed odds of all
      a text's authors, whose logarithms are ``total / n_terms + intercept``.
    """
    texts = materialize(terms.select(id_col, "n_terms").distinct().withColumn("_text", F.monotonically_increasing_id()))
    authors = candidates.select("author").distinct()
    if form == "gathered":
        # Every text's list holds all these names, so they fit one row.
        names = materialize(authors.agg(F.sort_array(F.collect_list("author")).alias("names")))
        authors = names.select(F.posexplode("names").alias("_author", "author")).withColumn("_author", F.col("_author").cast("long"))
    else:
        authors = authors.withColumn("_author", F.monotonically_increasing_id())
    authors = materialize(authors)
    rows = materialize(candidate_profiles(profiles, authors).join(authors, "author").drop("author"))
    # The number of a term tells its feature, too.
    features = list(weights) if weights else sorted(r["feature"] for r in rows.select("feature").distinct().collect())
    of = F.array_position(F.array(*map(F.lit, features)), F.col("feature")) - 1 if features else F.lit(0)
    term = F.monotonically_increasing_id() * max(len(features), 1) + of
    keys = materialize(rows.select("feature", "key").distinct().withColumn("term", term))

    n_texts, n_authors, n_rows = texts.count(), authors.count(), rows.count()
    author_blocks = min(max(n_authors, 1), 1 + n_rows // max(broadcast_max_rows, 1))
    busy = BLOCKS_PER_CORE * terms.sparkSession.sparkContext.defaultParallelism // author_blocks
    wanted = min(busy, n_texts * n_authors // author_blocks // PAIRS_PER_BLOCK)
    text_blocks = salt_buckets or max(1, wanted, -(-n_texts // TEXTS_PER_BLOCK))

    numbered = terms.join(texts, [id_col, "n_terms"]).select("_text", "n_terms", "feature", "key", "x")
    numbered = materialize(join_lookup(numbered, keys, ["feature", "key"], "_text"))
    asked = numbered.select(
        salt_of(F.col("_text"), text_blocks).alias("_texts"),
        F.explode(F.sequence(F.lit(0), F.lit(author_blocks - 1))).alias("_authors"),
        *block_columns(True, "_text", "x", "n_terms"),
    )
    known = join_lookup(rows, keys, ["feature", "key"], "_author").select(
        F.explode(F.sequence(F.lit(0), F.lit(text_blocks - 1))).alias("_texts"),
        salt_of(F.col("_author"), author_blocks).alias("_authors"),
        *block_columns(False, "_author", "mu", "sigma"),
    )
    by_feature = [1.0 if weights is None else weights[f] for f in features]
    sums = block_sums(top, by_feature, form, intercept)
    total = asked.unionByName(known).groupBy("_texts", "_authors").applyInArrow(sums, SCHEMAS[form])
    if form == "gathered":
        if author_blocks > 1:
            total = total.groupBy("_text", "n_terms").agg(F.sort_array(F.flatten(F.collect_list("totals"))).alias("totals"))
        named = F.transform("totals", lambda t: F.struct(F.get("names", t["_author"].cast("int")).alias("author"), t["total"].alias("total")))
        total = total.crossJoin(F.broadcast(names)).withColumn("totals", named).drop("names")
        return total.join(texts.drop("n_terms"), "_text").select(id_col, "n_terms", "totals")
    for names, key in ((authors, "_author"), (texts.drop("n_terms"), "_text")):
        total = total.join(F.broadcast(names) if fits_broadcast(names) else names, key)
    return total.select(id_col, "n_terms", "author", "total", *["odds"] * (form == "odds"))


def score_terms(terms: DataFrame, profiles: DataFrame, candidates: DataFrame, id_col: str = "path", **options) -> DataFrame:
    """``(id, author, score)``: 0-100 score of every text against every candidate author.

    ``top=k`` returns only scores that can be among a text's k best, ties
    included; all are computed.  ``form="gathered"`` returns ``(id, scores)``,
    with each text's (author, score) list.

    Every candidate profile has a row for text_length (never null in a
    profiled record), which is also a term of every non-empty text, so every
    (text, candidate) pair meets at least one term and gets its row here.
    """
    totals = similarity_totals(terms, profiles, candidates, id_col, **options)
    if options.get("form") == "gathered":
        score = F.transform("totals", lambda t: F.struct(t["author"].alias("author"), rounded_score(t["total"], F.col("n_terms")).alias("score")))
        return totals.select(id_col, score.alias("scores"))
    return totals.select(id_col, "author", rounded_score(F.col("total"), F.col("n_terms")).alias("score"))


def score_authors(records: DataFrame, profiles: DataFrame, candidates: DataFrame, id_col: str = "path", **kw) -> DataFrame:
    """``(id, author, score)`` for feature ``records`` (texts with text_length 0 are not scored)."""
    return score_terms(text_terms(records, id_col), profiles, candidates, id_col, **kw)


def scores_by_document(scores: DataFrame, id_col: str = "path") -> DataFrame:
    """``(id, scores)``: each text's (author, score) list, sorted by author.

    Scores that come gathered are not taken apart and sorted again.
    """
    if "scores" in scores.columns:
        return scores
    return scores.groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct("author", "score"))).alias("scores")
    )


def best_author(scores: DataFrame, id_col: str = "path") -> DataFrame:
    """``(id, best_author, score)``: the top-scoring author, ties to the smallest; null when the top is 0."""
    best = scores.groupBy(id_col).agg(
        F.max("score").alias("score"),
        F.min_by("author", F.struct(-F.col("score"), F.col("author"))).alias("top"),
    )
    return best.select(
        id_col, F.when(F.col("score") > 0, F.col("top")).alias("best_author"), "score"
    )


def attribution_report(scores: DataFrame, best: DataFrame, names: DataFrame, id_col: str = "path") -> DataFrame:
    """``(id, doc_name, author, score, is_best)``: every candidate's score and the winner.

    A text's name and winner are joined first and go to every task when they
    fit, so that the far more numerous scores stay where they are.
    """
    texts = materialize(best.select(id_col, "best_author").join(names.select(id_col, "doc_name"), id_col, "left"))
    return (
        scores.join(F.broadcast(texts) if fits_broadcast(texts) else texts, id_col)
        .select(
            id_col,
            "doc_name",
            "author",
            "score",
            F.coalesce(F.col("author") == F.col("best_author"), F.lit(False)).alias("is_best"),
        )
    )


def explain_verdicts(
    records: DataFrame, profiles: DataFrame, scores: DataFrame, id_col: str = "path"
) -> DataFrame:
    """``(id, best_author, rival, feature, key, lead)``: what each term adds to the winner's lead over the runner-up.

    A positive lead speaks for ``best_author``, a negative one for ``rival``,
    and those of a text add up to the difference of the two scores.  Only these
    two authors' profiles are looked up.  Texts without a verdict or a rival
    have no rows.
    """
    ranked = scores.withColumn("_rank", F.row_number().over(Window.partitionBy(id_col).orderBy(F.desc("score"), "author")))
    # Both authors come from one reading of the scores.
    ranked = materialize(ranked.where("_rank <= 2"))
    first = ranked.where("_rank = 1 and score > 0").select(id_col, F.col("author").alias("best_author"))
    second = ranked.where("_rank = 2").select(id_col, F.col("author").alias("rival"))
    verdicts = materialize(first.join(second, id_col))
    sides = [F.struct(F.col(who).alias("author"), F.lit(side).alias("side")) for who, side in (("best_author", 1), ("rival", -1))]
    sides = verdicts.select("*", F.inline(F.array(*sides)))
    terms = text_terms(records, id_col).join(sides, id_col)
    looked_up = terms.join(profiles.select("author", "feature", "key", "mu", "sigma"), ["author", "feature", "key"], "left")
    part = F.col("side") * similarity(F.col("x"), F.col("mu"), F.col("sigma"))
    return (
        looked_up.groupBy(id_col, "best_author", "rival", "feature", "key", "n_terms")
        .agg(F.sum(part).alias("lead"))
        .select(id_col, "best_author", "rival", "feature", "key", (100 * F.col("lead") / F.col("n_terms")).alias("lead"))
    )
