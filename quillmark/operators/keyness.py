"""Words that an author uses clearly more often than all others together (log-likelihood keyness)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.functions.plan import join_lookup, materialize
from quillmark.operators.tokens import word_tokens

# The critical value of the chi-squared distribution with one degree of freedom at 0.1%.
MIN_G2 = 10.83


def log_likelihood(n_author: Column, n_others: Column, size: Column, others_size: Column) -> Column:
    """G2 of a word that occurs ``n_author`` times in ``size`` words and ``n_others`` times in ``others_size``."""
    share = (n_author + n_others) / (size + others_size)
    # Only words that the author uses are compared, so just the others' count can be 0.
    others = F.when(n_others > 0, n_others * F.log(n_others / (others_size * share))).otherwise(0.0)
    return 2 * (n_author * F.log(n_author / (size * share)) + others)


def distinctive_author_words(corpus: DataFrame, author_docs: DataFrame, min_g2: float = MIN_G2) -> DataFrame:
    """``(author, word, n_author, n_others, g2)``: each author's words that reach ``min_g2``.

    ``author_docs`` pairs authors with their documents.  What the others use is
    the total less the author's own count, so no author is compared with
    another, and only words that an author uses get a row.  An author without
    others to compare with has none.
    """
    tokens = word_tokens(corpus.join(author_docs, "doc_id", "left_semi")).where("token <> ''")
    in_docs = tokens.groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(
        in_docs.join(author_docs, "doc_id").groupBy("author", F.col("token").alias("word")).agg(F.sum("n").alias("n_author"))
    )
    words = counts.groupBy("word").agg(F.sum("n_author").alias("n_all"))
    sizes = counts.groupBy("author").agg(F.sum("n_author").alias("size"))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    both = join_lookup(join_lookup(counts, words, ["word"], "author"), sizes, ["author"], "word")
    both = both.withColumns({"n_others": F.col("n_all") - F.col("n_author"), "others_size": F.lit(total) - F.col("size")})
    more_often = F.col("n_author") / F.col("size") > F.col("n_others") / F.col("others_size")
    g2 = log_likelihood(*map(F.col, ("n_author", "n_others", "size", "others_size")))
    found = both.where(F.col("others_size") > 0).where(more_often).withColumn("g2", g2)
    return found.where(F.col("g2") >= min_g2).select("author", "word", "n_author", "n_others", "g2")
