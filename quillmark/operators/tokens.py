"""Lines and the two token streams of every document.

Stream W (words) keeps only a-z, space, hyphen and apostrophe; stream P
(punctuated) keeps punctuation and deletes digits and double quotes.  Both
split each non-empty line on whitespace, and number tokens across the whole
text.  The streams have their own positions and lengths and are never aligned.

Tokenising works on one document row at a time (array functions), so it adds
no shuffle: the corpus keeps its partitioning by ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmark.functions.text import (
    clean_punctuated_line,
    clean_word_line,
    lines_of,
    punctuated_token_array,
    word_token_array,
)


def nonempty_lines(corpus: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)``: every line except the exactly empty ones.

    line_no counts all lines from 0 before dropping; nothing is cleaned yet.
    """
    return (
        corpus.select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("line_no", "line"))
        .where(F.col("line") != "")
    )


def normalize_words(lines: DataFrame) -> DataFrame:
    """``(doc_id, line_no, w_line)``: each kept line cleaned for stream W."""
    return lines.select("doc_id", "line_no", clean_word_line(F.col("line")).alias("w_line"))


def normalize_punctuated(lines: DataFrame) -> DataFrame:
    """``(doc_id, line_no, p_line)``: each kept line cleaned for stream P."""
    return lines.select("doc_id", "line_no", clean_punctuated_line(F.col("line")).alias("p_line"))


def with_token_arrays(corpus: DataFrame, words: bool = True, punctuated: bool = False) -> DataFrame:
    """Adds the token arrays ``w`` and/or ``p`` to each document row."""
    cols = [F.col("doc_id")]
    if words:
        cols.append(word_token_array(F.col("text")).alias("w"))
    if punctuated:
        cols.append(punctuated_token_array(F.col("text")).alias("p"))
    return corpus.select(*cols)


def _token_rows(docs: DataFrame, tokens: str) -> DataFrame:
    """``(doc_id, pos, token)`` from an array column of ``docs``."""
    # The outer form keeps Spark from tokenising once more to see whether there are tokens.
    return docs.select("doc_id", F.posexplode_outer(tokens).alias("pos", "token")).where("pos is not null")


def word_tokens(corpus: DataFrame) -> DataFrame:
    """Stream W: ``(doc_id, pos, token)``, positions 0..T-1 across the text."""
    return _token_rows(with_token_arrays(corpus), "w")


def punctuated_tokens(corpus: DataFrame) -> DataFrame:
    """Stream P: ``(doc_id, pos, token)``, with its own positions."""
    return _token_rows(with_token_arrays(corpus, words=False, punctuated=True), "p")


def word_token_rows(corpus: DataFrame) -> DataFrame:
    """``(doc_id, T, pos, token)`` with T = the document's W length.

    A document without tokens keeps one row with null pos and token, so that
    per-document aggregates over this table still give it a row.
    """
    return with_token_arrays(corpus).select(
        "doc_id", F.size("w").alias("T"), F.posexplode_outer("w").alias("pos", "token")
    )
