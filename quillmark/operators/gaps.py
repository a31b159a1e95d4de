"""Positions of marker tokens and the gaps between their consecutive occurrences.

Markers are comma tokens of stream P, a given word (by default "the") in
stream W, and each document's own most common word (MCW) and most common
non-stop word (MCWx) in stream W.  A gap is a position difference: neighbours
have gap 1 and k occurrences give k - 1 gaps, across lines and sentences.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.text import MCW_EXCLUDED, STOP_WORDS, array_mean, consecutive_gaps, positions_where
from quillmark.operators.lexical import first_token, token_counts
from quillmark.operators.tokens import punctuated_tokens, with_token_arrays, word_tokens


def word_occurrences(corpus: DataFrame, word: str = "the") -> DataFrame:
    """``(doc_id, pos)`` of W tokens equal to ``word``."""
    return word_tokens(corpus).where(F.col("token") == word).select("doc_id", "pos")


def comma_occurrences(corpus: DataFrame) -> DataFrame:
    """``(doc_id, pos)`` of P tokens containing a comma."""
    return punctuated_tokens(corpus).where(F.col("token").contains(",")).select("doc_id", "pos")


def document_markers(corpus: DataFrame) -> DataFrame:
    """``(doc_id, mcw, mcwx)``: each document's own marker words (null when none qualifies)."""
    return token_counts(corpus).groupBy("doc_id").agg(
        first_token(~F.col("token").isin(list(MCW_EXCLUDED)), "token").alias("mcw"),
        first_token(~F.col("token").isin(list(STOP_WORDS)), "token").alias("mcwx"),
    ).select("doc_id", F.col("mcw.token").alias("mcw"), F.col("mcwx.token").alias("mcwx"))


def _marked_words(corpus: DataFrame, **words: Column) -> DataFrame:
    """``(doc_id, marker, pos, token)`` of the W tokens that equal a document's marker words.

    ``words`` gives each marker's word, from the columns of ``document_markers``.
    A token that is several markers at once has a row for each.  The markers,
    one row per document, are looked up by hash, so the tokens are not sorted.
    """
    found = word_tokens(corpus).join(document_markers(corpus).hint("shuffle_hash"), "doc_id")
    is_marker = [F.col("token") == word for word in words.values()]
    names = F.array_compact(F.array(*[F.when(hit, F.lit(name)) for name, hit in zip(words, is_marker)]))
    return found.where(reduce(or_, is_marker)).select("doc_id", F.explode(names).alias("marker"), "pos", "token")


def marker_occurrences(corpus: DataFrame) -> DataFrame:
    """``(doc_id, marker, token, pos)``: W positions of each document's MCW and MCWx."""
    found = _marked_words(corpus, mcw=F.col("mcw"), mcwx=F.col("mcwx"))
    return found.select("doc_id", "marker", "token", "pos")


def occurrence_gaps(corpus: DataFrame, word: str = "the") -> DataFrame:
    """``(doc_id, marker, pos, gap)`` for every occurrence but a marker's first.

    Markers: 'comma' (P positions), the given word under the name 'the', and
    'mcw' and 'mcwx' (W positions).
    """
    occurrences = (
        _marked_words(corpus, the=F.lit(word), mcw=F.col("mcw"), mcwx=F.col("mcwx")).drop("token")
        .unionByName(comma_occurrences(corpus).select("doc_id", F.lit("comma").alias("marker"), "pos"))
    )
    by_marker = Window.partitionBy("doc_id", "marker").orderBy("pos")
    gap = (F.col("pos") - F.lag("pos").over(by_marker)).cast("int")
    return occurrences.withColumn("gap", gap).where(F.col("gap").isNotNull())


def gap_stats(gaps: Column, suffix: str) -> list[Column]:
    """Mean, minimum and maximum of a gap array, named ``{avg,min,max}_dist_consec_<suffix>``."""
    return [
        array_mean(gaps).alias(f"avg_dist_consec_{suffix}"),
        F.array_min(gaps).cast("long").alias(f"min_dist_consec_{suffix}"),
        F.array_max(gaps).cast("long").alias(f"max_dist_consec_{suffix}"),
    ]


def _with_gaps(docs: DataFrame, positions: Column) -> DataFrame:
    """Adds ``gaps`` between ``positions``: columns of their own, so that the tokens are searched once."""
    return docs.withColumn("positions", positions).withColumn("gaps", consecutive_gaps(F.col("positions")))


def comma_gap_stats(corpus: DataFrame) -> DataFrame:
    """Gap statistics of comma tokens in stream P; null below two occurrences."""
    docs = with_token_arrays(corpus, words=False, punctuated=True)
    docs = _with_gaps(docs, positions_where(F.col("p"), lambda t: t.contains(",")))
    return docs.select("doc_id", *gap_stats(F.col("gaps"), "comma"))


def word_gap_stats(corpus: DataFrame, word: str = "the") -> DataFrame:
    """Gap statistics of ``word`` in stream W (columns keep the name 'the')."""
    docs = _with_gaps(with_token_arrays(corpus), positions_where(F.col("w"), lambda t: t == F.lit(word)))
    return docs.select("doc_id", *gap_stats(F.col("gaps"), "the"))


def _marker_gap_stats(corpus: DataFrame, marker: str) -> DataFrame:
    # One row per document: looked up by hash, so neither texts nor tokens are sorted.
    markers = document_markers(corpus).select("doc_id", F.col(marker).alias("marker"))
    docs = with_token_arrays(corpus).join(markers.hint("shuffle_hash"), "doc_id")
    docs = _with_gaps(docs, positions_where(F.col("w"), lambda t: t == F.col("marker")))
    return docs.select("doc_id", *gap_stats(F.col("gaps"), marker))


def mcw_gap_stats(corpus: DataFrame) -> DataFrame:
    """Gap statistics of each document's MCW in stream W."""
    return _marker_gap_stats(corpus, "mcw")


def mcwx_gap_stats(corpus: DataFrame) -> DataFrame:
    """Gap statistics of each document's MCWx in stream W."""
    return _marker_gap_stats(corpus, "mcwx")
