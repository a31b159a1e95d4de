"""Sentences of the punctuated stream.

A sentence ends at every P token whose last character is '.', '?' or '!', and
at the document's last token.  Sentence lengths are computed on each
document's token array (no sort, no shuffle); only the length distribution
needs a grouping, keyed by ``doc_id`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.text import array_mean, lengths_up_to, previous_ends, sentence_ends
from quillmark.operators.tokens import with_token_arrays


def with_sentence_lengths(corpus: DataFrame) -> DataFrame:
    """``(doc_id, lengths)``: the array of sentence lengths of each document."""
    docs = with_token_arrays(corpus, words=False, punctuated=True).select("doc_id", sentence_ends(F.col("p")).alias("ends"))
    return docs.select("doc_id", lengths_up_to(F.col("ends")).alias("lengths"))


def with_length_shares(docs: DataFrame) -> DataFrame:
    """Adds ``shares`` to rows with sentence ``lengths``: (length, prob) by falling share, ties by length.

    Works inside each row: in the sorted lengths every run of equal values is one entry.
    """
    # No lambda refers to an array outside it, which Spark may compute anew for every element.
    docs = docs.withColumn("_sorted", F.sort_array("lengths"))
    placed = F.transform("_sorted", lambda x, i: F.struct(i.alias("at"), x.alias("length")))
    following = F.slice("_sorted", 2, F.greatest(F.size("_sorted"), F.lit(1)))
    run_end = F.zip_with(placed, following, lambda p, after: F.when(~p["length"].eqNullSafe(after), p))
    docs = docs.withColumn("_ends", F.array_compact(run_end))
    runs = F.zip_with("_ends", lengths_up_to(F.col("_ends.at")), lambda e, n: F.struct((-n).alias("order"), e["length"].alias("length")))
    totals = F.array_repeat(F.size("lengths"), F.size("_ends"))
    shares = F.zip_with(
        F.sort_array(runs), totals, lambda r, total: F.struct(r["length"].alias("length"), (-r["order"] / total).alias("prob"))
    )
    return docs.withColumn("shares", shares).drop("_sorted", "_ends")


def sentence_segments(corpus: DataFrame) -> DataFrame:
    """``(doc_id, pos, sentence_no)``: each P token with its 0-based sentence number."""
    docs = with_token_arrays(corpus, words=False, punctuated=True).select(
        "doc_id", sentence_ends(F.col("p")).alias("ends")
    )
    spans = F.arrays_zip(previous_ends(F.col("ends")).alias("prev"), F.col("ends").alias("last"))
    return (
        docs.select("doc_id", F.posexplode(spans).alias("sentence_no", "s"))
        .select(
            "doc_id",
            F.explode(F.sequence(F.col("s.prev") + 1, F.col("s.last"))).alias("pos"),
            F.col("sentence_no").cast("long").alias("sentence_no"),
        )
    )


def sentence_lengths(corpus: DataFrame) -> DataFrame:
    """``(doc_id, sentence_no, length)``: P tokens per sentence; they sum to the P length."""
    # The outer form keeps Spark from tokenising twice, once to see whether there are sentences.
    each = with_sentence_lengths(corpus).select("doc_id", F.posexplode_outer("lengths").alias("sentence_no", "length"))
    return each.where("length is not null").withColumn("sentence_no", F.col("sentence_no").cast("long"))


def sentence_length_stats(corpus: DataFrame) -> DataFrame:
    """``(doc_id, avg_sentence_len, max_sentence_len, min_sentence_len)``; null without P tokens."""
    return with_sentence_lengths(corpus).select(
        "doc_id",
        array_mean(F.col("lengths")).alias("avg_sentence_len"),
        F.array_max("lengths").alias("max_sentence_len"),
        F.array_min("lengths").alias("min_sentence_len"),
    )


def length_counts(lengths_by_doc: DataFrame, *carry: str) -> DataFrame:
    """``(doc_id, *carry, length, n, prob)`` from a ``lengths`` array column.

    A document without sentences keeps one row with null length and prob.
    """
    exploded = lengths_by_doc.select(
        "doc_id", *carry, F.size("lengths").alias("n_sent"), F.explode_outer("lengths").alias("length")
    )
    return (
        exploded.groupBy("doc_id", *carry, "n_sent", "length")
        .agg(F.count("length").alias("n"))
        .withColumn("prob", F.try_divide(F.col("n").cast("double"), F.col("n_sent")))
    )


def sentence_length_distribution(corpus: DataFrame) -> DataFrame:
    """``(doc_id, length, n, prob)``: share of sentences of each length."""
    return (
        length_counts(with_sentence_lengths(corpus))
        .where(F.col("length").isNotNull())
        .select("doc_id", "length", "n", "prob")
    )


def modal_sentence_share(corpus: DataFrame) -> DataFrame:
    """``(doc_id, prob_most_freq_sen)``: share of the most frequent length; null without sentences."""
    return (
        length_counts(with_sentence_lengths(corpus))
        .groupBy("doc_id")
        .agg(F.max("prob").alias("prob_most_freq_sen"))
    )


def rank_sentence_lengths(corpus: DataFrame) -> DataFrame:
    """``(doc_id, length, prob, rank)``: lengths by share descending, ties by length."""
    by_doc = Window.partitionBy("doc_id").orderBy(F.desc("prob"), F.asc("length"))
    return (
        sentence_length_distribution(corpus)
        .withColumn("rank", F.row_number().over(by_doc))
        .select("doc_id", "length", "prob", "rank")
    )
