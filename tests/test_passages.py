"""Passages: cutting at lines, and a made-up text by two hands."""

import random

from helpers import rows
from quillmark.plans.passages import attribute_passages, cut_passages

PLAIN = "the cat sat on the mat and the dog ran to the old house by the river".split()
ORNATE = "whereas notwithstanding aforesaid parties hereto, shall; covenant, of of of which, moreover: said".split()
SCHEMA = "doc_id long, folder string, doc_name string, text string"


def prose(words, seed, lines=300):
    draw = random.Random(seed)
    return "\r\n".join(" ".join(draw.choice(words) for _ in range(10)) + draw.choice([".", ""]) for _ in range(lines))


def test_lines_stay_whole(spark):
    text = "one two\n\n...\nthree\r\nfour five six seven eight nine\n--\nten"
    docs = spark.createDataFrame([(1, "unknown", "x", text), (2, "unknown", "y", ""), (3, "unknown", "z", "\n")], SCHEMA)
    got = [(r["passage_no"], r["text"]) for r in rows(cut_passages(docs, 3), "passage_no")]
    # Lines have 2, 1 (an empty word), 1, 6, 1 and 1 words, so number 2 stays unused.
    assert got == [(0, "one two\n..."), (1, "three\nfour five six seven eight nine"), (3, "--\nten")]


def test_two_hands_in_one_text(spark):
    docs = [(1, "known", "A___x", prose(PLAIN, 1)), (2, "known", "B___y", prose(ORNATE, 2)), (3, "known", "nobody", prose(PLAIN, 3))]
    docs += [(4, "unknown", "C___z", prose(PLAIN, 4, 200) + "\n" + prose(ORNATE, 5, 200)), (5, "unknown", "empty", "")]
    got = rows(attribute_passages(spark.createDataFrame(docs, SCHEMA)), "passage_no")
    assert [(r["doc_id"], r["passage_no"], r["n_words"], r["best_author"]) for r in got] == [
        (4, 0, 1000, "A"), (4, 1, 1000, "A"), (4, 2, 1000, "B"), (4, 3, 1000, "B")
    ]
    # Without authors to compare with, passages keep their rows.
    alone = rows(attribute_passages(spark.createDataFrame(docs[3:], SCHEMA)), "passage_no")
    assert [(r["best_author"], r["score"]) for r in alone] == [(None, None)] * 4
