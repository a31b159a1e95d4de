"""Approximate statistics stay within their stated error of the exact answers."""

from collections import Counter, defaultdict

import pytest

from helpers import rows
from quillmark import jobs
from quillmark.operators import approx
from quillmark.operators.sentences import sentence_lengths
from quillmark.operators.tokens import word_tokens


@pytest.fixture(scope="module")
def setup(spark, sf01):
    corpus = jobs.corpus(spark, sf01)
    authors = jobs.author_documents(spark, sf01)
    owner = {r["doc_id"]: r["author"] for r in rows(authors)}
    return corpus, authors, owner


def test_vocabulary_within_five_percent(setup):
    corpus, authors, owner = setup
    exact = defaultdict(set)
    for r in rows(word_tokens(corpus)):
        if r["doc_id"] in owner:
            exact[owner[r["doc_id"]]].add(r["token"])
    got = {r["author"]: r["approx_vocabulary"] for r in rows(approx.approx_author_vocabulary(corpus, authors))}
    assert got.keys() == exact.keys()
    for author, words in exact.items():
        if len(words) < 100:
            assert got[author] == len(words)
        assert abs(got[author] - len(words)) <= 0.05 * len(words)


def test_top_words_bounds(setup):
    corpus, _, _ = setup
    counts = Counter(r["token"] for r in rows(word_tokens(corpus)))
    n = sum(counts.values())
    got = {r["token"]: r["approx_count"] for r in rows(approx.approx_corpus_top_words(corpus))}
    for token, c in counts.items():
        if c > 0.001 * n:
            assert token in got
        if c < 0.0005 * n:
            assert token not in got
    for token, value in got.items():
        assert abs(value - counts[token]) <= 0.0005 * n


def test_quantile_ranks_within_one_percent(setup):
    corpus, authors, owner = setup
    pooled = defaultdict(list)
    for r in rows(sentence_lengths(corpus)):
        if r["doc_id"] in owner:
            pooled[owner[r["doc_id"]]].append(r["length"])
    got = {r["author"]: r for r in rows(approx.approx_sentence_length_quantiles(corpus, authors))}
    assert got.keys() == pooled.keys()
    for author, values in pooled.items():
        values.sort()
        n = len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[author][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_author_with_only_an_empty_text_has_no_words(spark):
    corpus = spark.createDataFrame([("a", ""), ("b", "one two two")], "doc_id string, text string")
    authors = spark.createDataFrame([("a", "A"), ("b", "B")], "doc_id string, author string")
    assert dict(approx.approx_author_vocabulary(corpus, authors).collect()) == {"A": 0, "B": 2}
