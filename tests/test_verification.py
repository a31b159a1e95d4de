"""Claimed authors, confidence and the learned classifier, against brute force and on small stores."""

from collections import Counter, defaultdict

import pytest

import brute
from helpers import rows
from quillmark import jobs
from quillmark.operators import scoring
from quillmark.operators.features import stack_features
from quillmark.plans import verification


def brute_score(stacked, terms, author):
    counts = Counter(a for a, _ in {(r["author"], r["record_no"]) for r in stacked})
    return round(brute.score(terms, brute.profiles(stacked, counts), author), 3)


def test_claims_match_brute_force(spark, odd):
    own = defaultdict(lambda: defaultdict(list))
    for r in rows(stack_features(jobs.compact_feature_store(spark, odd))):
        own[r["author"]][r["record_no"]].append(r)
    pending = jobs.read_pending_records(spark, odd)
    claims = {r["path"]: r["author"] for r in rows(pending.where("text_length > 0"), "path") if len(own.get(r["author"], ())) >= 3}
    terms = defaultdict(list)
    for r in rows(scoring.text_terms(pending, "path")):
        terms[r["path"]].append((r["feature"], r["key"], r["x"]))
    own_scores = {}
    got = {r["path"]: r for r in rows(jobs.verify_claimed_authors(spark, odd), "path")}
    assert got.keys() == claims.keys() and got
    for path, author in claims.items():
        docs = own[author]
        if author not in own_scores:
            own_scores[author] = [
                brute_score([r for n, d in docs.items() if n != left_out for r in d], [(r["feature"], r["key"], r["value"]) for r in doc], author)
                for left_out, doc in docs.items()
            ]
        score = brute_score([r for d in docs.values() for r in d], terms[path], author)
        m = sum(s <= got[path]["score"] for s in own_scores[author])
        assert got[path]["claimed_author"] == author and got[path]["n_own"] == len(docs)
        assert got[path]["score"] == pytest.approx(score, abs=1.5e-3)
        assert got[path]["p_value"] == pytest.approx((1 + m) / (1 + len(docs)))


def test_confidence_is_the_nearest_rising_function(spark):
    # Made-up verdicts: (score, right). Scores 20 and 30 fall out of order and share one value.
    learned = [(10.0, 0), (20.0, 1), (20.0, 1), (30.0, 0), (40.0, 1)]
    labelled = spark.createDataFrame([("A" if right else "B", "A", s) for s, right in learned], "true_author string, best_author string, score double")
    asked = [(5.0, "A"), (10.0, "A"), (15.0, "A"), (25.0, "A"), (35.0, "B"), (90.0, "A"), (0.0, None)]
    verdicts = spark.createDataFrame(asked, "score double, best_author string")
    got = [r["confidence"] for r in verification.verdict_confidence(verdicts, labelled).collect()]
    assert got == [0, 0, pytest.approx(1 / 3), pytest.approx(2 / 3), pytest.approx(5 / 6), 1, None]
    assert {r["confidence"] for r in verification.verdict_confidence(verdicts, labelled.limit(0)).collect()} == {None}
