"""The 26-feature record: a hand-worked document, edge cases, and agreement with the single operators."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, rows
from quillmark import jobs
from quillmark.operators import features, gaps, lexical, sentences
from quillmark.schemas import FEATURE_COLUMNS

DOC = "The cat sat, and the dog ran.\nOf the cat, of mice, of men!\nThe cat of old?"


@pytest.fixture(scope="module")
def one(spark):
    docs = spark.createDataFrame([(1, DOC), (2, ""), (3, "go go go"), (4, "1905\n* * *")], "doc_id long, text string")
    return {r["doc_id"]: r for r in rows(features.extract_features(docs))}


def test_hand_worked_document(one):
    r = one[1]
    assert (r["vocabulary_size"], r["text_length"]) == (10, 18)
    assert r["v_t"] == pytest.approx(10 / 18)
    assert r["entropy"] == pytest.approx(3.016876, abs=1e-6)
    assert (r["avg_sentence_len"], r["max_sentence_len"], r["min_sentence_len"]) == (6.0, 7, 4)
    assert [(e["length"], e["prob"]) for e in r["prob_distr_freq_sen"]] == [(7, pytest.approx(2 / 3)), (4, pytest.approx(1 / 3))]
    assert r["prob_most_freq_sen"] == pytest.approx(2 / 3)
    assert [e["word"] for e in r["prob_distr_of_30"]] == ["of", "the", "cat", "and", "dog", "men", "mice", "old", "ran", "sat"]
    assert (r["mcw"], r["mcwx"]) == ("of", "cat")
    assert r["prob_of_the_most_common_word"] == pytest.approx(4 / 18)
    assert r["prob_of_the_most_common_word_x"] == pytest.approx(3 / 18)
    assert r["prob_of_the"] == pytest.approx(4 / 18)
    assert r["prob_of_comma"] == pytest.approx(3 / 18)
    assert (r["avg_dist_consec_comma"], r["min_dist_consec_comma"], r["max_dist_consec_comma"]) == (4.5, 2, 7)
    assert (r["avg_dist_consec_mcw"], r["min_dist_consec_mcw"], r["max_dist_consec_mcw"]) == (3.0, 2, 4)
    assert (r["avg_dist_consec_mcwx"], r["min_dist_consec_mcwx"], r["max_dist_consec_mcwx"]) == (7.0, 6, 8)
    assert r["avg_dist_consec_the"] == pytest.approx(14 / 3)
    assert (r["min_dist_consec_the"], r["max_dist_consec_the"]) == (4, 6)


def test_empty_text_keeps_its_row(one):
    r = one[2]
    assert (r["vocabulary_size"], r["text_length"]) == (0, 0)
    assert r["prob_distr_freq_sen"] == [] and r["prob_distr_of_30"] == []
    others = [c for c in FEATURE_COLUMNS if c not in ("vocabulary_size", "text_length", "prob_distr_freq_sen", "prob_distr_of_30")]
    assert all(r[c] is None for c in others)


def test_single_word_and_missing_markers(one):
    r = one[3]
    assert r["entropy"] == 0.0 and str(r["entropy"]) == "0.0"
    assert r["prob_of_the"] == 0.0
    assert r["avg_dist_consec_the"] is None and r["avg_dist_consec_comma"] is None
    assert (r["mcw"], r["avg_dist_consec_mcw"]) == ("go", 1.0)
    empty_lines = one[4]
    assert (empty_lines["text_length"], empty_lines["mcw"]) == (2, "")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_record_equals_the_single_operators(spark, request, folder):
    """The one-pass extractor agrees with each feature's own operator on real tables."""
    corpus = jobs.corpus(spark, request.getfixturevalue(folder))
    record = features.extract_features(corpus)
    parts = [
        lexical.vocabulary_size(corpus),
        lexical.text_length(corpus),
        lexical.type_token_ratio(corpus).withColumnRenamed("type_token_ratio", "v_t"),
        lexical.word_entropy(corpus),
        sentences.sentence_length_stats(corpus),
        sentences.modal_sentence_share(corpus),
        lexical.word_probability(corpus).withColumnRenamed("prob", "prob_of_the"),
        lexical.comma_rate(corpus),
        lexical.most_common_word(corpus).withColumnRenamed("prob", "prob_of_the_most_common_word"),
        lexical.most_common_nonstop_word(corpus).withColumnRenamed("prob", "prob_of_the_most_common_word_x"),
        gaps.comma_gap_stats(corpus),
        gaps.mcw_gap_stats(corpus),
        gaps.mcwx_gap_stats(corpus),
        gaps.word_gap_stats(corpus),
    ]
    expected = parts[0]
    for part in parts[1:]:
        expected = expected.join(part, "doc_id")
    cols = ["doc_id", "mcw", "mcwx"] + [c for c in FEATURE_COLUMNS if c not in ("prob_distr_freq_sen", "prob_distr_of_30")]
    assert_same(rows(record.select(*cols), "doc_id"), rows(expected.select(*cols), "doc_id"))

    top = lexical.top_words(corpus).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.struct(F.col("token").alias("word"), "prob").alias("e")))).alias("l")
    ).select("doc_id", F.transform("l", lambda x: x["e"]).alias("prob_distr_of_30"))
    got = {r["doc_id"]: r["prob_distr_of_30"] for r in rows(record.select("doc_id", "prob_distr_of_30"))}
    for r in rows(top):
        assert got[r["doc_id"]] == r["prob_distr_of_30"]
    ranked = sentences.rank_sentence_lengths(corpus).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "length", "prob"))).alias("l")
    )
    got = {r["doc_id"]: [(e["length"], e["prob"]) for e in r["prob_distr_freq_sen"]] for r in rows(record)}
    for r in rows(ranked):
        assert got[r["doc_id"]] == [(e["length"], e["prob"]) for e in r["l"]]


def test_occurrence_gaps_agree_with_gap_stats(spark, sf001):
    corpus = jobs.corpus(spark, sf001)
    gaps_rows = gaps.occurrence_gaps(corpus)
    stats = gaps_rows.groupBy("doc_id", "marker").agg(F.avg("gap").alias("a"), F.min("gap").alias("lo"), F.max("gap").alias("hi"))
    record = {r["doc_id"]: r for r in rows(features.extract_features(corpus))}
    for r in rows(stats):
        f = record[r["doc_id"]]
        assert f[f"avg_dist_consec_{r['marker']}"] == pytest.approx(r["a"])
        assert (f[f"min_dist_consec_{r['marker']}"], f[f"max_dist_consec_{r['marker']}"]) == (r["lo"], r["hi"])


def test_extracted_features_stack_without_being_stored_first(spark):
    # Many sentences of different lengths: work that grew with the square of their number would not end.
    text = "\n".join(" ".join(["word"] * (n % 40 + 1)) + "." for n in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    terms = rows(features.stack_terms(features.extract_features(docs), "doc_id"), "feature", "key")
    shares = {r["key"]: r["value"] for r in terms if r["feature"] == "prob_distr_freq_sen"}
    assert shares == {str(n): pytest.approx(1 / 40) for n in range(1, 41)}
