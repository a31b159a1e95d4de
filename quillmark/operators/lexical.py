"""Word statistics of every document: counts, vocabulary, entropy, ranks and top words.

All groupings are keyed by ``doc_id`` first, so on a corpus partitioned by
``doc_id`` they run without another shuffle; windows are per document.  Word
ties are broken by ascending token (code-point order), so results do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.text import MCW_EXCLUDED, STOP_WORDS
from quillmark.operators.tokens import with_token_arrays, word_token_rows

TOP_WORDS = 30


def _prob(n: Column, total: Column) -> Column:
    return F.try_divide(n.cast("double"), total)


def token_counts(corpus: DataFrame) -> DataFrame:
    """``(doc_id, T, token, n)``; a document without tokens has one row with null token and n 0."""
    return word_token_rows(corpus).groupBy("doc_id", "T", "token").agg(F.count("pos").alias("n"))


def with_rank(counts: DataFrame) -> DataFrame:
    """Adds ``rank``: 1, 2, ... by n descending, ties by token ascending."""
    by_doc = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.asc("token"))
    return counts.withColumn("rank", F.when(F.col("token").isNotNull(), F.row_number().over(by_doc)))


def word_counts(corpus: DataFrame) -> DataFrame:
    """``(doc_id, token, n)``: occurrences of each W token, the empty token included."""
    return token_counts(corpus).where(F.col("token").isNotNull()).select("doc_id", "token", "n")


def vocabulary_size(corpus: DataFrame) -> DataFrame:
    """``(doc_id, vocabulary_size)``: distinct W tokens; 0 without tokens."""
    return with_token_arrays(corpus).select(
        "doc_id", F.size(F.array_distinct("w")).cast("long").alias("vocabulary_size")
    )


def text_length(corpus: DataFrame) -> DataFrame:
    """``(doc_id, text_length)``: number of W tokens."""
    return with_token_arrays(corpus).select("doc_id", F.size("w").cast("long").alias("text_length"))


def type_token_ratio(corpus: DataFrame) -> DataFrame:
    """``(doc_id, type_token_ratio)``: V / T, null when T = 0."""
    return with_token_arrays(corpus).select(
        "doc_id", _prob(F.size(F.array_distinct("w")), F.size("w")).alias("type_token_ratio")
    )


def entropy_of(n: Column, total: Column) -> Column:
    """Aggregate: Shannon entropy in bits of the counts ``n`` summing to ``total``.

    Written as ``0.0 - sum`` so that a single word gives 0.0, never -0.0.
    """
    p = _prob(n, total)
    return F.lit(0.0) - F.sum(p * F.log2(p))


def word_entropy(corpus: DataFrame) -> DataFrame:
    """``(doc_id, entropy)``: entropy of the word distribution; null when T = 0."""
    return token_counts(corpus).groupBy("doc_id").agg(
        entropy_of(F.col("n"), F.col("T")).alias("entropy")
    )


def word_distribution(corpus: DataFrame) -> DataFrame:
    """``(doc_id, token, n, prob)`` with prob = n / T."""
    return (
        token_counts(corpus)
        .where(F.col("token").isNotNull())
        .select("doc_id", "token", "n", _prob(F.col("n"), F.col("T")).alias("prob"))
    )


def word_probability(corpus: DataFrame, word: str = "the") -> DataFrame:
    """``(doc_id, prob)``: share of W tokens equal to ``word``; null when T = 0."""
    hits = F.size(F.filter("w", lambda t: t == F.lit(word)))
    return with_token_arrays(corpus).select("doc_id", _prob(hits, F.size("w")).alias("prob"))


def comma_rate(corpus: DataFrame) -> DataFrame:
    """``(doc_id, prob_of_comma)``: P tokens containing a comma, over the W length T.

    It may exceed 1, because the two streams have different lengths.
    """
    commas = F.size(F.filter("p", lambda t: t.contains(",")))
    return with_token_arrays(corpus, words=True, punctuated=True).select(
        "doc_id", _prob(commas, F.size("w")).alias("prob_of_comma")
    )


def remove_stop_words(distribution: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """Rows of a word distribution whose token is not a stop word (not renormalised)."""
    return distribution.where(~F.col("token").isin(list(stop_words)))


def rank_words(corpus: DataFrame) -> DataFrame:
    """``(doc_id, token, n, prob, rank)``: words by frequency, ties by token."""
    return with_rank(word_distribution(corpus)).select("doc_id", "token", "n", "prob", "rank")


def top_words(corpus: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """``(doc_id, rank, token, prob)`` for rank <= k; prob is over the whole text."""
    by_doc = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.asc("token"))
    return (
        word_distribution(corpus)
        .withColumn("rank", F.row_number().over(by_doc))
        .where(F.col("rank") <= k)
        .select("doc_id", "rank", "token", "prob")
    )


def first_token(eligible: Column, *fields: str) -> Column:
    """Aggregate: fields of the most frequent eligible token (ties by token)."""
    order = F.when(eligible & F.col("token").isNotNull(), F.struct(-F.col("n"), F.col("token")))
    return F.min_by(F.struct(*[F.col(f) for f in fields]), order)


def _top_word(corpus: DataFrame, eligible: Column, name: str) -> DataFrame:
    counts = token_counts(corpus).withColumn("prob", _prob(F.col("n"), F.col("T")))
    best = counts.groupBy("doc_id").agg(first_token(eligible, "token", "prob").alias("best"))
    return best.select("doc_id", F.col("best.token").alias(name), F.col("best.prob").alias("prob"))


def most_common_word(corpus: DataFrame, excluded=MCW_EXCLUDED) -> DataFrame:
    """``(doc_id, mcw, prob)``: the top word other than the excluded ones; nulls if none."""
    return _top_word(corpus, ~F.col("token").isin(list(excluded)), "mcw")


def most_common_nonstop_word(corpus: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """``(doc_id, mcwx, prob)``: the top word outside the stop list; nulls if none."""
    return _top_word(corpus, ~F.col("token").isin(list(stop_words)), "mcwx")
