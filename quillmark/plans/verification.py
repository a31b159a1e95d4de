"""Testing claimed authorship, and how far a verdict can be trusted."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.plan import materialize
from quillmark.operators.features import profiled, stack_terms
from quillmark.operators.profiles import author_doc_counts, profiles_of_stacked
from quillmark.operators.scoring import rounded_score, similarity, text_terms
from quillmark.plans.validation import own_similarities

# Documents that an author needs for a test: each is compared with the profile of at least two others.
MIN_OWN_DOCS = 3


def verify_claimed_authors(claims: DataFrame, store: DataFrame, min_docs: int = MIN_OWN_DOCS) -> DataFrame:
    """``(path, claimed_author, score, n_own, p_value)``: can each text be by the author that its name claims?

    ``claims`` are feature rows with ``path`` and ``author`` (the claim),
    ``store`` has one row per stored document.  The text's score against the
    author is compared with those of the author's own documents, each scored
    against the profile of the others; ``p_value`` is the share that does no
    better, the text included.  A small one speaks against the claim.  Other
    authors play no part.
    """
    texts = profiled(claims).select("*", F.col("author").alias("claimed_author")).where("author is not null")
    docs = profiled(store).join(texts.select("author").distinct(), "author", "left_semi")
    counts = author_doc_counts(docs).where(F.col("n") >= min_docs)
    docs = docs.join(counts.select("author"), "author", "left_semi")
    terms = materialize(stack_terms(docs, "author", "record_no", with_count=True))

    def scored(similarities: DataFrame, *keys: str) -> DataFrame:
        total = similarities.groupBy(*keys, "n_terms", "author").agg(F.sum("similarity").alias("total"))
        return total.select(*keys, "author", rounded_score(F.col("total"), F.col("n_terms")).alias("score"))

    profiles = profiles_of_stacked(terms, counts).select("author", "feature", "key", "mu", "sigma")
    asked = text_terms(texts, "path").join(texts.select("path", "author").join(counts, "author", "left_semi"), "path")
    looked_up = asked.join(profiles, ["author", "feature", "key"], "left")
    claimed = looked_up.withColumn("similarity", similarity(F.col("x"), F.col("mu"), F.col("sigma")))
    claimed = materialize(scored(claimed, "path"))

    # Scores have three decimals, so an author has at most 100,001 different ones, however many documents.
    own = scored(own_similarities(docs, terms, counts), "doc").groupBy("author", "score").agg(F.count(F.lit(1)).alias("docs"))
    marks = own.unionByName(claimed.select("author", "score", F.lit(0).cast("long").alias("docs")))
    marks = marks.groupBy("author", "score").agg(F.sum("docs").alias("docs"))
    up_to = Window.partitionBy("author").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    no_better = marks.select("author", "score", F.sum("docs").over(up_to).alias("m"))
    tested = claimed.join(no_better, ["author", "score"]).join(counts, "author")
    p_value = (1 + F.col("m")) / (1 + F.col("n"))
    return tested.select("path", F.col("author").alias("claimed_author"), "score", F.col("n").alias("n_own"), p_value.alias("p_value"))


def verdict_confidence(verdicts: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds ``confidence`` to ``verdicts`` (best_author, score): how often verdicts of such a score are right.

    Learned from ``labelled`` verdicts (true_author, best_author, score) by
    isotonic regression: confidence never falls with the score.  It is null
    where nobody is named, and everywhere without labelled verdicts.
    """
    right = F.coalesce(F.col("best_author") == F.col("true_author"), F.lit(False)).cast("double")
    # Equal scores share one value, so their mean and number say all: at most 100,001 rows.
    outcomes = labelled.where("score is not null").groupBy("score").agg(F.avg(right).alias("right"), F.count(F.lit(1)).cast("double").alias("n"))
    outcomes = materialize(outcomes)
    if outcomes.isEmpty():
        return verdicts.withColumn("confidence", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="right", weightCol="n", predictionCol="_confidence").fit(outcomes)
    named = F.when(F.col("best_author").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_confidence")))
    return model.transform(verdicts).withColumn("confidence", named).drop("_confidence")
