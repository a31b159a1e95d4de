"""The 26-feature style record of every document, and its long (stacked) form.

``extract_features`` computes every feature of a corpus in one plan with two
branches that share the corpus scan and its single shuffle:

* stream W, exploded into token rows and counted by hash: a per-document rank
  of the distinct words picks the top words, MCW and MCWx, and one aggregation
  assembles the lexical features;
* both streams kept as one array per document: sentence lengths and their
  distribution, comma counts, and the gaps of commas and marker words come from
  array functions.

The marker words reach the arrays by a hash join on ``doc_id``, which both
branches are partitioned by, so it needs no exchange and sorts no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillmark.functions.text import (
    MCW_EXCLUDED,
    STOP_WORDS,
    array_mean,
    consecutive_gaps,
    lengths_up_to,
    positions_where,
    sentence_ends,
)
from quillmark.operators.gaps import gap_stats
from quillmark.operators.lexical import TOP_WORDS, entropy_of, first_token, token_counts, with_rank
from quillmark.operators.sentences import with_length_shares
from quillmark.operators.tokens import with_token_arrays
from quillmark.schemas import (
    FEATURE_COLUMNS,
    SCALAR_FEATURES,
    SENTENCE_DISTRIBUTION,
    WORD_DISTRIBUTION,
)


def _lexical_features(corpus: DataFrame, k: int, word: str, excluded, stop_words) -> DataFrame:
    counts = with_rank(token_counts(corpus)).withColumn("prob", F.try_divide(F.col("n").cast("double"), F.col("T")))
    top = F.collect_list(
        F.when(F.col("rank") <= k, F.struct("rank", F.col("token").alias("word"), "prob"))
    )
    lex = counts.groupBy("doc_id").agg(
        F.count("token").cast("long").alias("vocabulary_size"),
        F.max("T").cast("long").alias("text_length"),
        entropy_of(F.col("n"), F.col("T")).alias("entropy"),
        F.sum(F.when(F.col("token") == word, F.col("n"))).alias("n_word"),
        first_token(~F.col("token").isin(list(excluded)), "token", "prob").alias("mcw"),
        first_token(~F.col("token").isin(list(stop_words)), "token", "prob").alias("mcwx"),
        F.sort_array(top).alias("top"),
    )
    t = F.col("text_length")
    return lex.select(
        "doc_id",
        F.col("mcw.token").alias("mcw"),
        F.col("mcwx.token").alias("mcwx"),
        "vocabulary_size",
        "text_length",
        F.try_divide(F.col("vocabulary_size").cast("double"), t).alias("v_t"),
        "entropy",
        F.col("mcw.prob").alias("prob_of_the_most_common_word"),
        F.col("mcwx.prob").alias("prob_of_the_most_common_word_x"),
        F.try_divide(F.coalesce(F.col("n_word"), F.lit(0)).cast("double"), t).alias("prob_of_the"),
        F.transform("top", lambda e: F.struct(e["word"].alias("word"), e["prob"].alias("prob"))).alias(
            WORD_DISTRIBUTION
        ),
    )


def _with_ordered_features(docs: DataFrame, word: str) -> DataFrame:
    """Adds the features that depend on the order of tokens, from the arrays ``w`` and ``p`` and the marker words."""
    docs = docs.withColumn("ends", sentence_ends(F.col("p"))).withColumn("lengths", lengths_up_to(F.col("ends")))
    docs = with_length_shares(docs)
    docs = docs.withColumns(
        {
            "at_comma": positions_where(F.col("p"), lambda t: t.contains(",")),
            "at_mcw": positions_where(F.col("w"), lambda t: t == F.col("mcw")),
            "at_mcwx": positions_where(F.col("w"), lambda t: t == F.col("mcwx")),
            "at_the": positions_where(F.col("w"), lambda t: t == F.lit(word)),
        }
    )
    markers = ("comma", "mcw", "mcwx", "the")
    gaps = docs.withColumns({f"gaps_{m}": consecutive_gaps(F.col(f"at_{m}")) for m in markers})
    return gaps.select(
        "*",
        F.size("at_comma").alias("n_comma"),
        array_mean(F.col("lengths")).alias("avg_sentence_len"),
        F.array_max("lengths").alias("max_sentence_len"),
        F.array_min("lengths").alias("min_sentence_len"),
        F.get("shares", F.lit(0))["prob"].alias("prob_most_freq_sen"),
        F.col("shares").alias(SENTENCE_DISTRIBUTION),
        *[stat for m in markers for stat in gap_stats(F.col(f"gaps_{m}"), m)],
    )


def extract_features(
    corpus: DataFrame,
    k: int = TOP_WORDS,
    word: str = "the",
    excluded=MCW_EXCLUDED,
    stop_words=STOP_WORDS,
) -> DataFrame:
    """One style record per document: ``doc_id, mcw, mcwx`` and the 26 features.

    A document without tokens keeps its row: V = T = 0, empty lists, the rest null.
    ``mcw`` and ``mcwx`` name the marker words; they describe and are never scored.
    """
    lexical = _lexical_features(corpus, k, word, excluded, stop_words)
    docs = with_token_arrays(corpus, words=True, punctuated=True)
    joined = _with_ordered_features(docs.join(lexical.hint("shuffle_hash"), "doc_id"), word)
    comma = F.try_divide(F.col("n_comma").cast("double"), F.col("text_length")).alias("prob_of_comma")
    cols = [comma if c == "prob_of_comma" else F.col(c) for c in FEATURE_COLUMNS]
    return joined.select("doc_id", "mcw", "mcwx", *cols)


def _valid(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def _list_terms(feature: str, entries: Column, name: str) -> Column:
    """The valid ``entries`` of a list as terms, a key listed twice summed into one.

    Lists are short (at most 30 words, or the distinct sentence lengths); the
    summing path only runs for the rare list that repeats a key.
    """

    def term(key: Column, value: Column) -> Column:
        return F.struct(F.lit(feature).alias("feature"), key.cast("string").alias("key"), value.alias("value"))

    def total(key: Column) -> Column:
        return F.aggregate(F.filter(entries, lambda e: e[name] == key), F.lit(0.0), lambda acc, e: acc + e["prob"])

    keys = F.array_distinct(entries[name])
    once = F.size(keys) == F.size(entries)
    return F.when(once, F.transform(entries, lambda e: term(e[name], e["prob"]))).otherwise(
        F.transform(keys, lambda key: term(key, total(key)))
    )


def with_terms(records: DataFrame, *ids: str, scalars=SCALAR_FEATURES) -> DataFrame:
    """``(*ids, terms)``: all terms of each feature row as ``array<struct<feature, key, value>>``.

    Each non-null, non-NaN scalar gives key ''; each list entry gives its
    sentence length (as a decimal string) or word as key.  Built per row, so
    stacking a table needs no shuffle.  The valid entries are a column of their
    own, so that they are picked once however often they are read.
    """
    lists = {SENTENCE_DISTRIBUTION: "length", WORD_DISTRIBUTION: "word"}

    def valid(feature: str, name: str) -> Column:
        return F.filter(F.coalesce(F.col(feature), F.array()), lambda e: _valid(e["prob"]) & e[name].isNotNull())

    scalar_terms = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.lit("").alias("key"), F.col(c).cast("double").alias("value"))
            for c in scalars
        ]
    )
    picked = records.select(
        *ids,
        F.filter(scalar_terms, lambda t: _valid(t["value"])).alias("_scalars"),
        *[valid(*of).alias(f"_{of[0]}") for of in lists.items()],
    )
    terms = F.concat("_scalars", *[_list_terms(feature, F.col(f"_{feature}"), name) for feature, name in lists.items()])
    return picked.select(*ids, terms.alias("terms"))


def stack_terms(records: DataFrame, *ids: str, with_count: bool = False) -> DataFrame:
    """``(*ids, [n_terms,] feature, key, value)``: the long form of feature rows."""
    terms = with_terms(records, *ids)
    if with_count:
        terms = terms.withColumn("n_terms", F.size("terms").cast("long"))
    extra = ["n_terms"] if with_count else []
    return terms.select(*ids, *extra, F.inline("terms"))


def stack_group_terms(records: DataFrame, id_col: str, groups: dict[str, list[str]]) -> DataFrame:
    """``(text, n_terms, feature, key, value)``: the terms of each group of features as those of a text of its own.

    ``text`` is the struct of ``id_col`` and ``feature_group``; ``groups`` names the features of each.
    """

    def group(name: str, features: list[str]) -> Column:
        return F.struct(F.lit(name).alias("feature_group"), F.filter("terms", lambda t: t["feature"].isin(features)).alias("own"))

    terms = with_terms(records, id_col)
    grouped = terms.select(id_col, F.inline(F.array(*[group(*g) for g in groups.items()])))
    text = F.struct(id_col, "feature_group").alias("text")
    return grouped.select(text, F.size("own").cast("long").alias("n_terms"), F.inline("own"))


def profiled(records: DataFrame) -> DataFrame:
    """Feature rows that describe a non-empty text (text_length > 0)."""
    return records.where(F.col("text_length") > 0)


def stack_features(store: DataFrame) -> DataFrame:
    """``(author, record_no, feature, key, value)`` over the profiled documents of a store."""
    return stack_terms(profiled(store), "author", "record_no")


__all__ = ["extract_features", "stack_features", "stack_group_terms", "stack_terms", "with_terms", "profiled"]
