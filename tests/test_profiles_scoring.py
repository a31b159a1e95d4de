"""Profiles and scores: the hand-worked case, brute-force checks, and the incremental update."""

from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import brute
from helpers import rows
from quillmark import jobs
from quillmark.operators import profiles, scoring
from quillmark.operators.features import stack_features
from quillmark.operators.similarity_sums import block_sums

ROWS = [
    (1, "A", 1.0, 0.1, {"the": 0.5, "of": 0.2}),
    (2, "A", 2.0, 0.1, {"the": 0.3}),
    (3, "A", 3.0, 0.1, {"the": 0.4, "of": 0.1}),
    (4, "B", 4.0, 0.2, {"the": 0.2}),
    (5, "B", 5.0, 0.2, {"the": 0.2}),
    (6, "B", 6.0, 0.2, {"the": 0.2, "and": 0.3}),
    (7, None, 3.0, 0.1, {"the": 0.4, "of": 0.3, "cat": 0.1}),
]


@pytest.fixture(scope="module")
def small(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, author string, x double, c double, top map<string,double>")
    scalars = df.select(
        "author",
        F.col("doc_id").alias("record_no"),
        F.explode(
            F.array(
                F.struct(F.lit("x").alias("feature"), F.lit("").alias("key"), F.col("x").alias("value")),
                F.struct(F.lit("c").alias("feature"), F.lit("").alias("key"), F.col("c").alias("value")),
            )
        ).alias("t"),
    ).select("author", "record_no", "t.*")
    tops = df.select("author", F.col("doc_id").alias("record_no"), F.lit("prob_distr_of_30").alias("feature"), F.explode("top").alias("key", "value"))
    stacked = scalars.unionByName(tops)
    known = stacked.where(F.col("author").isNotNull())
    counts = known.select("author", "record_no").distinct().groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    terms = stacked.where(F.col("author").isNull()).select(
        F.col("record_no").alias("doc_id"), F.lit(5).cast("long").alias("n_terms"), "feature", "key", F.col("value").alias("x")
    )
    return known, counts, terms


def test_hand_worked_profiles_and_scores(small):
    known, counts, terms = small
    prof = {(r["author"], r["feature"], r["key"]): r for r in rows(profiles.profiles_of_stacked(known, counts))}
    assert (prof[("A", "x", "")]["mu"], prof[("A", "x", "")]["sigma"]) == (2.0, 1.0)
    assert (prof[("A", "c", "")]["mu"], prof[("A", "c", "")]["sigma"]) == (0.1, 0.0)
    assert (prof[("B", "prob_distr_of_30", "the")]["mu"], prof[("B", "prob_distr_of_30", "the")]["sigma"]) == (0.2, 0.0)
    assert prof[("A", "prob_distr_of_30", "of")]["mu"] == pytest.approx(0.1)
    assert prof[("B", "prob_distr_of_30", "and")]["sigma"] == pytest.approx(0.173205, abs=1e-6)
    prof_df = profiles.profiles_of_stacked(known, counts)
    candidates = profiles.candidate_authors(counts)
    for options in ({}, {"broadcast_max_rows": 0, "salt_buckets": 3}):
        scores = {r["author"]: r["score"] for r in rows(scoring.score_terms(terms, prof_df, candidates, "doc_id", **options))}
        assert scores == {"A": 54.837, "B": 2.707}
    best = rows(scoring.best_author(scoring.score_terms(terms, prof_df, candidates, "doc_id"), "doc_id"))
    assert best == [{"doc_id": 7, "best_author": "A", "score": 54.837}]


def test_ties_and_zero_scores_in_best_author(spark):
    scores = spark.createDataFrame(
        [("p", "B", 10.0), ("p", "A", 10.0), ("q", "A", 0.0), ("q", "B", 0.0)], "path string, author string, score double"
    )
    assert rows(scoring.best_author(scores)) == [
        {"path": "p", "best_author": "A", "score": 10.0},
        {"path": "q", "best_author": None, "score": 0.0},
    ]


@pytest.fixture(scope="module")
def store01(spark, sf01):
    return jobs.compact_feature_store(spark, sf01)


def test_profiles_match_brute_force(store01):
    stacked = rows(stack_features(store01))
    counts = Counter()
    for r in {(r["author"], r["record_no"]) for r in stacked}:
        counts[r[0]] += 1
    expected = brute.profiles(stacked, counts)
    got = {(r["author"], r["feature"], r["key"]): r for r in rows(profiles.author_profiles(store01))}
    assert got.keys() == expected.keys()
    assert profiles.author_profiles(store01).count() == len(expected)
    for k, (n, mu, sigma) in expected.items():
        r = got[k]
        assert r["n_docs"] == n
        assert r["mu"] == pytest.approx(mu, rel=1e-9, abs=1e-12)
        if sigma is None:
            assert r["sigma"] is None
        else:
            assert r["sigma"] == pytest.approx(sigma, rel=1e-7, abs=1e-12)
        if sigma == 0.0:
            assert r["sigma"] == 0.0 and r["mu"] == mu


def test_pending_scores_match_brute_force(spark, sf01, store01):
    stacked = rows(stack_features(store01))
    counts = Counter(a for a, _ in {(r["author"], r["record_no"]) for r in stacked})
    prof = brute.profiles(stacked, counts)
    candidates = {a for a, n in counts.items() if n >= 2}
    pending = jobs.read_pending_records(spark, sf01)
    terms = defaultdict(list)
    for r in rows(scoring.text_terms(pending, "path")):
        terms[r["path"]].append((r["feature"], r["key"], r["x"]))
    got = {(r["path"], r["author"]): r["score"] for r in rows(jobs.score_authors(spark, sf01))}
    assert set(got) == {(p, a) for p in terms for a in candidates}
    for (path, author), value in got.items():
        assert value == pytest.approx(brute.score(terms[path], prof, author), abs=1.5e-3)


def test_match_profile_and_similarity_agree_with_scores(spark, sf01):
    sims = jobs.feature_similarity(spark, sf01)
    mean = sims.groupBy("path", "author").agg(F.bround(100 * F.avg("similarity"), 3).alias("score"))
    assert rows(mean) == rows(jobs.score_authors(spark, sf01))
    sim_values = [r["similarity"] for r in rows(sims.select("similarity"))]
    assert all(0.0 <= v <= 1.0 for v in sim_values)


def test_the_empty_word_is_a_distribution_entry(spark):
    # Made-up terms: an author whose frequent words include the empty one.
    terms = [("A", i, "prob_distr_of_30", key, p) for i in range(2) for key, p in (("", 0.1 + i / 10), ("the", 0.2))]
    terms += [("A", i, "entropy", "", 5.0 + i) for i in range(2)]
    stacked = spark.createDataFrame(terms, "author string, record_no long, feature string, key string, value double")
    counts = spark.createDataFrame([("A", 2)], "author string, n long")
    got = rows(profiles.profiles_of_stacked(stacked, counts), "feature", "key")
    assert [(r["feature"], r["key"]) for r in got] == [("entropy", ""), ("prob_distr_of_30", ""), ("prob_distr_of_30", "the")]
    assert [r["feature"] for r in rows(profiles.scalar_profiles(stacked))] == ["entropy"]


def test_lookups_shuffle_terms_and_not_their_pairs(spark, sf001):
    matched = jobs.match_profile(spark, sf001)
    plan = matched._jdf.queryExecution().executedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "part#" in last_join and "author#" not in last_join
    pairs = jobs.candidate_pairs(spark, sf001)
    some = pairs.where("hash(path, author) % 2 = 0")
    terms = scoring.text_terms(jobs.read_pending_records(spark, sf001), "path")
    got = scoring.match_profile(some, terms, jobs.author_profiles(spark, sf001))
    key = ("path", "author", "feature", "key")
    assert 0 < some.count() < pairs.count()
    assert rows(got, *key) == rows(matched.join(some, ["path", "author"], "left_semi").select(*got.columns), *key)


def test_similarities_are_summed_where_they_arise(spark, sf001):
    scores = jobs.score_authors(spark, sf001)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(path" not in plan and "hashpartitioning(_text" in plan
    store = jobs.compact_feature_store(spark, sf001)
    known = profiles.author_profiles(store)
    candidates = profiles.candidate_authors(profiles.author_doc_counts(store))
    # Profiles that are broadcast in several parts give the same scores.
    in_parts = scoring.score_authors(jobs.read_pending_records(spark, sf001), known, candidates, broadcast_max_rows=known.count() // 2)
    assert rows(in_parts, "path", "author") == rows(scores, "path", "author")


def test_a_texts_pairs_follow_one_another(spark, sf01):
    # Many authors and few texts: the texts must lead all the same.
    texts = jobs.read_pending_records(spark, sf01).limit(3)
    authors = spark.range(20_000).selectExpr("concat('author ', id) AS author")
    paths = [r["path"] for r in scoring.candidate_pairs(texts, authors).select("path").collect()]
    assert len(paths) == 60_000
    assert sum(a != b for a, b in zip(paths, paths[1:])) == 2


def test_scores_that_cannot_win_are_left_out(spark, sf001):
    records = jobs.read_pending_records(spark, sf001)
    store = jobs.compact_feature_store(spark, sf001)
    known = profiles.author_profiles(store)
    candidates = profiles.candidate_authors(profiles.author_doc_counts(store))
    every = scoring.score_authors(records, known, candidates)
    likely = scoring.score_authors(records, known, candidates, top=1)
    assert likely.count() < every.count()
    assert rows(scoring.best_author(likely), "path") == rows(scoring.best_author(every), "path")


def test_gathered_scores_equal_those_of_single_authors(spark, sf001):
    known = jobs.author_profiles(spark, sf001)
    candidates = profiles.candidate_authors(profiles.author_doc_counts(jobs.compact_feature_store(spark, sf001)))
    records = jobs.read_pending_records(spark, sf001)
    single = rows(scoring.scores_by_document(scoring.score_authors(records, known, candidates)), "path")
    assert single and rows(jobs.scores_by_document(spark, sf001), "path") == single
    # Several blocks of authors give parts of each list.
    in_parts = scoring.score_authors(records, known, candidates, broadcast_max_rows=known.count() // 2, form="gathered")
    assert rows(scoring.scores_by_document(in_parts), "path") == single


def test_sums_of_likely_winners_are_exact():
    # Single precision cannot tell the first two authors apart: their means differ in the tenth digit.
    mu = [1e6, 1e6 + 1e-4, 5.0]
    known = [(False, author, 0, m, 1e-4) for author, m in enumerate(mu)]
    block = [*known, (True, 7, 0, 1e6 + 1e-4, 1.0)]
    columns = [pa.array(column) for column in zip(*block)]
    batch = pa.RecordBatch.from_arrays(columns, names=["is_text", "no", "term", "a", "b"])
    found = [row for part in block_sums(1, [1.0])([batch]) for row in part.to_pylist()]
    assert [(row["_text"], row["_author"], row["total"]) for row in found] == [(7, 1, 1.0)]
