"""Approximate corpus statistics with bounded memory per group.

* Vocabulary per author: a HyperLogLog++ sketch per author (partial sketches
  merge across tasks, so a prolific author is never one task's worth of
  tokens), recounted exactly for the authors whose estimate is small.
* Corpus top words: all words are counted in one pass, with partial counts per
  task, and those above a share of the corpus are kept.
* Sentence-length quantiles per author: Greenwald-Khanna summaries
  (``percentile_approx``), merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.functions.plan import materialize
from quillmark.functions.text import word_token_array
from quillmark.operators.sentences import sentence_lengths
from quillmark.operators.tokens import word_tokens

# Relative standard deviation of the distinct-count sketch: 2%, so about 4% at 95% confidence.
VOCABULARY_RSD = 0.02
# Estimates below this are recounted exactly, so small counts are exact.
EXACT_BELOW = 200
# Frequent-item support: tokens above this share of all tokens are candidates.
TOP_WORD_SUPPORT = 0.0005
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_author_vocabulary(corpus: DataFrame, author_docs: DataFrame, rsd: float = VOCABULARY_RSD) -> DataFrame:
    """``(author, approx_vocabulary)``: estimated distinct W tokens over each author's documents.

    An author whose texts hold no token has 0.
    """
    docs = corpus.join(author_docs.select("doc_id", "author"), "doc_id").select("author", "text")

    def words(of: DataFrame) -> DataFrame:
        # Words are made distinct within each text before they travel.
        return of.select("author", F.explode_outer(F.array_distinct(word_token_array(F.col("text")))).alias("token"))

    # One row per author; written once, since it also picks the authors to recount.
    estimate = materialize(words(docs).groupBy("author").agg(F.approx_count_distinct("token", rsd).alias("estimate")))
    few = docs.join(estimate.where(F.col("estimate") < EXACT_BELOW).select("author"), "author", "left_semi")
    exact = words(few).distinct().groupBy("author").agg(F.count("token").alias("exact"))
    return estimate.join(exact, "author", "left").select(
        "author", F.coalesce("exact", "estimate").cast("long").alias("approx_vocabulary")
    )


def approx_corpus_top_words(corpus: DataFrame, support: float = TOP_WORD_SUPPORT) -> DataFrame:
    """``(token, approx_count)``: every token above ``support`` of all W tokens, with its count.

    Counts are combined before the shuffle, so frequent words cost no more than rare ones.
    """
    counts = materialize(word_tokens(corpus).groupBy("token").agg(F.count(F.lit(1)).alias("approx_count")))
    total = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.where(F.col("approx_count") >= F.lit(support * total))


def approx_sentence_length_quantiles(
    corpus: DataFrame, author_docs: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``(author, p50, p90, p99)``: sentence-length percentiles over each author's sentences."""
    docs = corpus.join(author_docs.select("doc_id"), "doc_id", "left_semi")
    lengths = sentence_lengths(docs).join(author_docs.select("doc_id", "author"), "doc_id")
    q = lengths.groupBy("author").agg(
        F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "author",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
