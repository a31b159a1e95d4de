"""Tokenising and sentences on hand-worked texts."""

import pytest
from pyspark.sql import functions as F

from helpers import rows
from quillmark.functions.text import lengths_up_to, punctuated_token_array, sentence_ends, word_token_array
from quillmark.operators import sentences, tokens

# (text, W tokens, P tokens, sentence lengths)
CASES = [
    ("a\tb c\xa0d", ["ab", "cd"], ["a", "b", "c", "d"], [4]),
    ("Café ÉTÉ", ["caf", "t"], ["café", "été"], [2]),
    ("Well--it's well-known---no?", ["well", "it's", "well-known", "-no"], ["well", "it's", "well-known", "-no?"], [4]),
    ("one\r\n\r\n1905\r\n* * *\r\ntwo", ["one", "", "", "two"], ["one", "", "*", "*", "*", "two"], [6]),
    ("End.\n42", ["end", ""], ["end.", ""], [1, 1]),
    ("Mr. Fox ran. . . Stop!", ["mr", "fox", "ran", "stop"], ["mr.", "fox", "ran.", ".", ".", "stop!"], [1, 2, 1, 1, 1]),
    ("\"Go!\" he said. 'No!' she said.", ["go", "he", "said", "'no'", "she", "said"], ["go!", "he", "said.", "'no!'", "she", "said."], [1, 2, 3]),
    ("1,000 a,b,c", ["abc"], [",", "a,b,c"], [2]),
    ("go go go", ["go", "go", "go"], ["go", "go", "go"], [3]),
    ("", [], [], []),
    ("a\rb\n\nc\r\n", ["a", "b", "c"], ["a", "b", "c"], [3]),
    ("x\x1cy\u2003z", ["xyz"], ["x", "y", "z"], [3]),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "doc_id long, text string")


def test_token_arrays_and_sentences(docs):
    got = docs.select(
        "doc_id",
        word_token_array(F.col("text")).alias("w"),
        punctuated_token_array(F.col("text")).alias("p"),
    ).select("doc_id", "w", "p", lengths_up_to(sentence_ends(F.col("p"))).alias("s"))
    for r in got.collect():
        _, w, p, s = CASES[r.doc_id]
        assert (r.w, r.p, r.s) == (w, p, s), CASES[r.doc_id][0]


def test_token_tables_number_positions_across_lines(docs):
    w = rows(tokens.word_tokens(docs), "doc_id", "pos")
    for doc_id, case in enumerate(CASES):
        mine = [r for r in w if r["doc_id"] == doc_id]
        assert [r["pos"] for r in mine] == list(range(len(case[1])))
        assert [r["token"] for r in mine] == case[1]
    p = rows(tokens.punctuated_tokens(docs), "doc_id", "pos")
    assert sum(1 for r in p if r["doc_id"] == 3) == 6


def test_nonempty_lines_keep_numbering_before_dropping(docs):
    lines = rows(tokens.nonempty_lines(docs.where("doc_id = 3")), "line_no")
    assert [(r["line_no"], r["line"]) for r in lines] == [(0, "one"), (2, "1905"), (3, "* * *"), (4, "two")]
    words = rows(tokens.normalize_words(tokens.nonempty_lines(docs.where("doc_id = 2"))))
    assert words[0]["w_line"] == "well it's well-known -no"
    punct = rows(tokens.normalize_punctuated(tokens.nonempty_lines(docs.where("doc_id = 7"))))
    assert punct[0]["p_line"] == ", a,b,c"


def test_sentence_segments_match_lengths(docs):
    segments = sentences.sentence_segments(docs)
    counted = rows(segments.groupBy("doc_id", "sentence_no").count(), "doc_id", "sentence_no")
    lengths = rows(sentences.sentence_lengths(docs), "doc_id", "sentence_no")
    assert [(r["doc_id"], r["sentence_no"], r["count"]) for r in counted] == [
        (r["doc_id"], r["sentence_no"], r["length"]) for r in lengths
    ]
    for doc_id, case in enumerate(CASES):
        assert [r["length"] for r in lengths if r["doc_id"] == doc_id] == case[3]


def test_sentence_stats_and_distribution(docs):
    stats = {r["doc_id"]: r for r in rows(sentences.sentence_length_stats(docs))}
    assert stats[5]["avg_sentence_len"] == pytest.approx(1.2)
    assert (stats[5]["max_sentence_len"], stats[5]["min_sentence_len"]) == (2, 1)
    assert stats[9]["avg_sentence_len"] is None
    ranked = rows(sentences.rank_sentence_lengths(docs.where("doc_id = 5")), "rank")
    assert [(r["length"], r["rank"]) for r in ranked] == [(1, 1), (2, 2)]
    modal = {r["doc_id"]: r["prob_most_freq_sen"] for r in rows(sentences.modal_sentence_share(docs))}
    assert modal[5] == pytest.approx(0.8) and modal[9] is None


def test_whole_texts_give_the_tokens_of_their_lines(spark):
    text = "ΟΔΟΣ\r\n\r\nΟΔΟΣ Σ\r\ra-\r\n-b  --  c\n \n\t1905\n\" x y\"\x85z\n--\n\n"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    lines = tokens.nonempty_lines(docs)
    for got, cleaned, name in (
        (tokens.word_tokens(docs), tokens.normalize_words(lines), "w_line"),
        (tokens.punctuated_tokens(docs), tokens.normalize_punctuated(lines), "p_line"),
    ):
        expected = [t for r in rows(cleaned, "line_no") for t in r[name].split() or [""]]
        assert [r["token"] for r in rows(got, "pos")] == expected
