"""Per-author profiles: mean and sample standard deviation of every feature.

Every document weighs the same whatever its length.  Scalar features are
averaged over the documents that have a value; distribution entries (sentence
lengths and top words) count 0 for each of the author's documents that lacks
the key, so a word ranked 31st in a text counts 0 there.

All statistics are algebraic (count, mean, population variance, min, max), so
the grouping pre-aggregates on the map side: an author holding a large share
of the store costs one partial row per task and key, never one task for the
whole author.  The zero padding is applied afterwards with the pairwise
variance update of Chan, Golub and LeVeque, without a dense author x key grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.operators.features import profiled, stack_features
from quillmark.schemas import LIST_FEATURES

MIN_CANDIDATE_DOCS = 2


def author_doc_counts(store: DataFrame) -> DataFrame:
    """``(author, n)``: profiled documents (text_length > 0) per author."""
    return profiled(store).groupBy("author").agg(F.count(F.lit(1)).alias("n"))


def candidate_authors(doc_counts: DataFrame, min_docs: int = MIN_CANDIDATE_DOCS) -> DataFrame:
    """``(author)``: authors with enough profiled documents to be scored against."""
    return doc_counts.where(F.col("n") >= min_docs).select("author")


def moments(values: Column) -> list[Column]:
    """Aggregates kept per (author, feature, key): count, mean, population variance, range."""
    return [
        F.count(values).alias("m"),
        F.avg(values).alias("a"),
        F.var_pop(values).alias("v"),
        F.min(values).alias("lo"),
        F.max(values).alias("hi"),
    ]


def _scalar_stats() -> tuple[Column, Column]:
    """mu and sigma of a scalar from its ``moments`` and sample deviation ``sd``."""
    constant = F.col("lo") == F.col("hi")
    mu = F.when(constant, F.col("lo")).otherwise(F.col("a"))
    sigma = F.when(F.col("m") < 2, F.lit(None).cast("double")).when(constant, F.lit(0.0)).otherwise(F.col("sd"))
    return mu, sigma


def scalar_profiles(stacked: DataFrame) -> DataFrame:
    """``(author, feature, n_docs, mu, sigma)`` of the scalar terms.

    sigma uses the n - 1 divisor and is null below two values; constant values
    give exactly that value and sigma 0.
    """
    agg = stacked.where(~F.col("feature").isin(LIST_FEATURES)).groupBy("author", "feature").agg(
        *moments(F.col("value")), F.stddev_samp("value").alias("sd")
    )
    mu, sigma = _scalar_stats()
    return agg.select("author", "feature", F.col("m").alias("n_docs"), mu.alias("mu"), sigma.alias("sigma"))


def padded_stats(m: Column, a: Column, v: Column, n: Column) -> tuple[Column, Column]:
    """Mean and sample deviation over n values, of which n - m are zeros.

    ``m``, ``a`` and ``v`` are the count, mean and population variance of the
    non-zero-padded values.
    """
    n_d = n.cast("double")
    m_d = m.cast("double")
    mu = a * m_d / n_d
    m2 = m_d * v + a * a * m_d * (n_d - m_d) / n_d
    sigma = F.when(n >= 2, F.sqrt(F.greatest(m2, F.lit(0.0)) / (n_d - 1)))
    return mu, sigma


def _distribution_stats() -> tuple[Column, Column]:
    """mu and sigma of a distribution entry from its ``moments`` and the author's number of documents ``n``."""
    mu, sigma = padded_stats(F.col("m"), F.col("a"), F.col("v"), F.col("n"))
    constant = (F.col("m") == F.col("n")) & (F.col("lo") == F.col("hi"))
    return (
        F.when(constant, F.col("lo")).otherwise(mu),
        F.when(F.col("n") < 2, F.lit(None).cast("double")).when(constant, F.lit(0.0)).otherwise(sigma),
    )


def distribution_profiles(stacked: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """``(author, feature, key, n_docs, mu, sigma)`` of the distribution entries, zero-padded.

    n_docs is the author's number of profiled documents (from ``doc_counts``).
    """
    agg = stacked.where(F.col("feature").isin(LIST_FEATURES)).groupBy("author", "feature", "key").agg(
        *moments(F.col("value"))
    )
    mu, sigma = _distribution_stats()
    return agg.join(doc_counts, "author").select(
        "author", "feature", "key", F.col("n").alias("n_docs"), mu.alias("mu"), sigma.alias("sigma")
    )


def profiles_of_stacked(stacked: DataFrame, doc_counts: DataFrame) -> DataFrame:
    """The rows of ``scalar_profiles`` (key '') and ``distribution_profiles``, from one pass over the terms."""
    is_list = F.col("feature").isin(LIST_FEATURES)
    key = F.when(is_list, F.col("key")).otherwise(F.lit(""))
    agg = stacked.groupBy("author", "feature", key.alias("key")).agg(*moments(F.col("value")), F.stddev_samp("value").alias("sd"))
    counted = agg.join(doc_counts, "author", "left").where(~is_list | F.col("n").isNotNull())
    either = [F.when(is_list, of_list).otherwise(scalar) for of_list, scalar in zip(_distribution_stats(), _scalar_stats())]
    n_docs = F.when(is_list, F.col("n")).otherwise(F.col("m"))
    return counted.select("author", "feature", "key", n_docs.alias("n_docs"), either[0].alias("mu"), either[1].alias("sigma"))


def author_profiles(store: DataFrame) -> DataFrame:
    """``(author, feature, key, n_docs, mu, sigma)``: the full profile of every author.

    ``store`` holds one row per stored document (a compacted store).
    """
    return profiles_of_stacked(stack_features(store), author_doc_counts(store))


def _merged(n1: Column, mu1: Column, m2_1: Column, n2: Column, mu2: Column, m2_2: Column):
    """Pairwise combination of two (count, mean, sum of squared deviations) summaries."""
    n = n1 + n2
    n_d = n.cast("double")
    delta = mu2 - mu1
    mu = (n1 * mu1 + n2 * mu2) / n_d
    m2 = m2_1 + m2_2 + delta * delta * n1 * n2 / n_d
    return n, mu, m2


def update_profiles(old_profiles: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Profiles after adding ``new_docs`` (store rows), from the old profiles alone.

    Old rows give (n_docs, mu, sigma); the new documents give the moments of
    their own values.  Distribution keys new to an author are zero-padded over
    the author's old documents, keys the new documents lack over the new ones,
    and authors new to the store start from nothing.  The old feature records
    are never read.
    """
    c = F.col
    old_n = old_profiles.groupBy("author").agg(F.max("n_docs").alias("n1"))
    new_rows = profiled(new_docs)
    new_n = author_doc_counts(new_rows).withColumnRenamed("n", "n2")
    new = stack_features(new_rows).groupBy("author", "feature", "key").agg(*moments(c("value")))
    old = old_profiles.select(
        "author", "feature", "key", c("n_docs").alias("o_n"), c("mu").alias("o_mu"), c("sigma").alias("o_sigma")
    )
    both = (
        old.join(new, ["author", "feature", "key"], "full")
        .join(old_n, "author", "left")
        .join(new_n, "author", "left")
        .withColumn("n1", F.coalesce(c("n1"), F.lit(0)).cast("long"))
        .withColumn("n2", F.coalesce(c("n2"), F.lit(0)).cast("long"))
    )
    is_list = c("feature").isin(LIST_FEATURES)
    old_present = c("o_n").isNotNull()
    new_present = c("m").isNotNull()
    m_new = F.coalesce(c("m"), F.lit(0)).cast("double")
    a_new = F.coalesce(c("a"), F.lit(0.0))
    v_new = F.coalesce(c("v"), F.lit(0.0))
    n2_d = c("n2").cast("double")
    # Old summary: scalars over their values, distributions over all n1 documents
    # (a key the old profile lacks is n1 zeros).
    c1 = F.when(is_list, c("n1")).otherwise(F.coalesce(c("o_n"), F.lit(0)).cast("long"))
    mu1 = F.coalesce(c("o_mu"), F.lit(0.0))
    m2_1 = F.when((c1 >= 2) & c("o_sigma").isNotNull(), c("o_sigma") * c("o_sigma") * (c1 - 1)).otherwise(F.lit(0.0))
    # New summary: scalars over their values, distributions over all n2 new documents.
    c2 = F.when(is_list, c("n2")).otherwise(F.coalesce(c("m"), F.lit(0)).cast("long"))
    mu2 = F.when(c2 > 0, F.when(is_list, a_new * m_new / n2_d).otherwise(a_new)).otherwise(F.lit(0.0))
    m2_2 = (
        F.when(is_list & (c("n2") > 0), m_new * v_new + a_new * a_new * m_new * (n2_d - m_new) / n2_d)
        .when(~is_list, m_new * v_new)
        .otherwise(F.lit(0.0))
    )
    n, mu, m2 = _merged(c1, mu1, m2_1, c2, mu2, m2_2)
    # Constant values stay exact: every document has the key, all with one value.
    old_constant = (c1 == 0) | (
        old_present
        & ((c1 == 1) | (c("o_sigma") == 0))
        & F.when(is_list, c("o_mu") != 0).otherwise(F.lit(True))
    )
    new_constant = (c2 == 0) | (
        new_present & (c("lo") == c("hi")) & F.when(is_list, c("m") == c("n2")).otherwise(F.lit(True))
    )
    agree = (c1 == 0) | (c2 == 0) | (c("lo") == c("o_mu"))
    constant = old_constant & new_constant & agree
    value = F.when(c1 > 0, c("o_mu")).otherwise(c("lo"))
    unchanged = c2 == 0
    mu_out = F.when(unchanged, c("o_mu")).when(constant, value).otherwise(mu)
    sigma_out = (
        F.when(unchanged, c("o_sigma"))
        .when(n < 2, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(F.sqrt(F.greatest(m2, F.lit(0.0)) / (n - 1)))
    )
    n_out = F.when(unchanged, c("o_n")).otherwise(n)
    return both.select(
        "author",
        "feature",
        "key",
        n_out.cast("long").alias("n_docs"),
        mu_out.cast("double").alias("mu"),
        sigma_out.cast("double").alias("sigma"),
    )


def feature_discrimination(stacked: DataFrame) -> DataFrame:
    """``(feature, n_authors, n_docs, f_ratio)``: one-way ANOVA F of each scalar feature across authors.

    Only authors with at least two values of the feature take part, and only
    features with at least two such authors are listed; f_ratio is null when
    the within-author sum of squares is 0.
    """
    per_author = (
        stacked.where(~F.col("feature").isin(LIST_FEATURES))
        .groupBy("feature", "author")
        .agg(F.count("value").alias("n_a"), F.avg("value").alias("mean_a"), F.var_pop("value").alias("v_a"))
        .where(F.col("n_a") >= 2)
    )
    grand = per_author.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_authors"),
        F.sum("n_a").alias("n_docs"),
        (F.sum(F.col("n_a") * F.col("mean_a")) / F.sum("n_a")).alias("grand"),
    ).where(F.col("n_authors") >= 2)
    sums = per_author.join(grand, "feature").groupBy("feature", "n_authors", "n_docs").agg(
        F.sum(F.col("n_a") * F.pow(F.col("mean_a") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.col("n_a") * F.col("v_a")).alias("ssw"),
    )
    f_ratio = (F.col("ssb") / (F.col("n_authors") - 1)) / (F.col("ssw") / (F.col("n_docs") - F.col("n_authors")))
    return sums.select(
        "feature",
        F.col("n_authors").cast("long").alias("n_authors"),
        F.col("n_docs").cast("long").alias("n_docs"),
        F.when(F.col("ssw") > 0, f_ratio).alias("f_ratio"),
    )
