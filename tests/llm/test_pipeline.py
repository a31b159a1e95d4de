"""The stages of the corpus pipeline, each on small made-up tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "the house stands near a river and every morning people walk along its water with their children to school".split()
QUESTION = "which of these old stones did the river carry down from the hills during last spring"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, `a.b` string"


def prose(seed, n=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n)).capitalize() + "."


def junk(seed):
    draw = random.Random(seed)
    return " ".join(draw.choice(["$$$", "###", "QXZ", "%%", "77", "zzqx"]) for _ in range(80))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    good, bad = range(60), range(100, 160)
    rows = [(i, prose(i), "en", "ab"[i % 2]) for i in good] + [(i, junk(i), "en", "c") for i in bad]
    spark.createDataFrame([(*r, len(r[1]), None) for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in bad]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


@pytest.fixture(scope="module")
def docs(spark, tables):
    odd = [(500, None, None, None), (501, "", "en", None), (502, prose(1), "en", "a"), (502, prose(1), "en", "a"), (None, prose(90), "en", "b")]
    odd += [(503, f"{prose(91)} {QUESTION}", "en", "a"), (504, prose(92, 30_000), None, "a"), (505, "xqj zvw kqx " * 30, None, "a")]
    extra = spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in odd], SCHEMA)
    return spark.read.parquet(f"{tables}/documents.parquet").union(extra)


def ids(df):
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=str)


def test_quality_keeps_prose(spark, tables, docs):
    kept = stage("quality classifier")(spark, docs, tables)
    assert kept.columns == docs.columns
    assert set(range(60)) <= set(ids(kept)) and not set(range(100, 160)) & set(ids(kept))


def test_language_keeps_what_a_profile_fits(spark, tables, docs):
    prose_only = docs.where("doc_id is null or doc_id < 100 or doc_id >= 500")
    kept = stage("language identification")(spark, prose_only, tables)
    assert kept.columns == docs.columns
    assert ids(kept) == ids(prose_only.where("doc_id is null or doc_id not in (500, 501, 505)"))


def test_one_of_each_group_of_copies_stays(spark, tables, docs):
    kept = stage("near-duplicate removal")(spark, docs.where("doc_id is null or doc_id < 100 or doc_id >= 500"), tables)
    assert kept.columns == docs.columns
    # Document 502 stands there twice and copies document 1; the two texts without words are alike too.
    assert {1, 503, 504, 505, None} <= set(ids(kept)) and not {501, 502} & set(ids(kept))


def test_questions_are_removed(spark, tables, docs):
    kept = stage("benchmark decontamination")(spark, docs, tables)
    assert kept.columns == docs.columns
    assert ids(kept) == ids(docs.where("doc_id is null or doc_id <> 503"))


def test_mix_orders_what_it_takes(spark, tables, docs):
    mixed = stage("source mixing")(spark, docs, tables)
    assert set(docs.columns) < set(mixed.columns) and mixed.where("taken <= 0").count() == 0


def test_run_and_empty_table(spark, tables, docs, tmp_path):
    result = corpus_pipeline.run(spark, tables)
    assert 0 < result.count() <= 60 and result.where(F.col("doc_id") >= 100).count() == 0
    for _, each in corpus_pipeline.STAGES:
        assert each(spark, docs.limit(0), tables).count() == 0
