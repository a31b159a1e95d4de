"""Naming the likely author of every passage of a text, to reveal texts by more than one hand.

Texts are cut between lines into passages of about as many words each, and a
passage is treated as a text of its own.  Authors are profiled from passages
too, so that both sides have the same length and their features compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillmark.functions.plan import materialize
from quillmark.functions.text import clean_word_line, prefix_before, split_tokens
from quillmark.operators.features import extract_features
from quillmark.operators.profiles import author_doc_counts, author_profiles, candidate_authors
from quillmark.operators.scoring import best_author, score_authors
from quillmark.operators.tokens import nonempty_lines
from quillmark.sources.landing import AUTHOR_SEPARATOR, KNOWN, UNKNOWN

PASSAGE_WORDS = 1000


def cut_passages(corpus: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``(doc_id, passage_no, text)``: the non-empty lines of each document, in passages of about ``words`` words.

    A line belongs to the passage that its first word falls into, so lines stay
    whole, and one of more than ``words`` words leaves numbers unused.  A
    document without lines has no passages.  Counting runs along the lines of a
    document, so no task holds its tokens.
    """
    lines = nonempty_lines(corpus).withColumn("n", F.size(split_tokens(clean_word_line(F.col("line")))))
    earlier = Window.partitionBy("doc_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    placed = lines.withColumn("passage_no", F.floor(before / words))
    passages = placed.groupBy("doc_id", "passage_no").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    return passages.select("doc_id", "passage_no", F.array_join("lines.line", "\n").alias("text"))


def attribute_passages(corpus: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``(doc_id, passage_no, n_words, best_author, score)`` for every passage of the unknown texts.

    Authors are profiled from the passages of their known texts, each counting
    as one document.  A passage that shares nothing with any profile names
    nobody, and without candidate authors there is no score either.
    """
    author = F.when(F.col("folder") == KNOWN, prefix_before(F.col("doc_name"), AUTHOR_SEPARATOR))
    used = corpus.withColumn("author", author).where((F.col("folder") == UNKNOWN) | F.col("author").isNotNull())
    # The key carries what is needed later, so that no text is joined.
    keyed = used.select(F.struct("doc_id", "author").alias("doc_id"), "text")
    passages = cut_passages(keyed, words).select(F.struct("doc_id.*", "passage_no").alias("doc_id"), "text")
    features = materialize(extract_features(passages.repartition("doc_id")))
    known = features.where("doc_id.author is not null").withColumns({"author": F.col("doc_id.author"), "record_no": F.col("doc_id")})
    unknown = features.where("doc_id.author is null")
    scores = score_authors(unknown, author_profiles(known), candidate_authors(author_doc_counts(known)), "doc_id", top=1)
    verdicts = best_author(scores, "doc_id")
    return (
        unknown.select("doc_id", F.col("text_length").alias("n_words"))
        .join(verdicts, "doc_id", "left")
        .select("doc_id.doc_id", "doc_id.passage_no", "n_words", "best_author", "score")
    )
