"""The feature store: compaction, validation, pending records and stacking."""

import pytest

from helpers import assert_same, rows
from quillmark.operators.features import stack_features
from quillmark.schemas import METRIC_RECORDS_SCHEMA, PENDING_METRICS_SCHEMA, STORE_COLUMNS
from quillmark.sources import store


def _record(author, record_no, source_file, **values):
    base = {c: None for c in STORE_COLUMNS}
    base.update(author=author, record_no=record_no, source_file=source_file, vocabulary_size=5, text_length=10)
    base["prob_distr_freq_sen"] = [{"length": 3, "prob": 1.0}]
    base["prob_distr_of_30"] = [{"word": "the", "prob": 0.3}, {"word": "of", "prob": 0.2}]
    base.update(values)
    return tuple(base[c] for c in STORE_COLUMNS)


@pytest.fixture(scope="module")
def records(spark):
    data = [
        _record("Ann", 0, "a.txt", v_t=0.5),
        _record("Ann", 0, "a.txt", v_t=0.5),
        _record("Ann", 3, "a.txt", v_t=0.5),
        _record("Ann", 1, None, v_t=0.4),
        _record("Ann", 2, None, v_t=0.4),
        _record("Ann ", 0, "a.txt", v_t=0.5),
        _record("Bo", 0, "b.txt", vocabulary_size=12, prob_of_the=1.5),
        _record("Bo", 1, "c.txt", min_sentence_len=9, avg_sentence_len=5.0, max_sentence_len=8,
                min_dist_consec_the=3, avg_dist_consec_the=2.0, max_dist_consec_the=4),
        _record("Bo", 2, "d.txt", vocabulary_size=0, text_length=0, prob_distr_freq_sen=[], prob_distr_of_30=[]),
        _record("Bo", 4, "e.txt", prob_distr_of_30=[{"word": "x", "prob": 0.25}, {"word": "x", "prob": 0.25}, {"word": "y", "prob": float("nan")}],
                entropy=float("nan")),
    ]
    return spark.createDataFrame(data, METRIC_RECORDS_SCHEMA)


def test_compaction_keeps_oldest_and_legacy_rows(records):
    kept = [(r["author"], r["record_no"]) for r in rows(store.compact_feature_store(records), "author", "record_no")]
    assert kept == [("Ann", 0), ("Ann", 1), ("Ann", 2), ("Ann ", 0), ("Bo", 0), ("Bo", 1), ("Bo", 2), ("Bo", 4)]
    again = store.compact_feature_store(store.compact_feature_store(records))
    assert_same(rows(again, "author", "record_no"), rows(store.compact_feature_store(records), "author", "record_no"))


def test_validation_rules(records):
    broken = [(r["author"], r["record_no"], r["rule"]) for r in rows(store.validate_feature_store(records))]
    assert broken == [("Bo", 0, "prob_range"), ("Bo", 0, "v_gt_t"), ("Bo", 1, "gap_order"), ("Bo", 1, "sentence_order")]


def test_stacking_skips_nulls_nan_and_sums_repeated_keys(records):
    stacked = rows(stack_features(store.compact_feature_store(records)).where("author = 'Bo' and record_no = 4"))
    words = [(r["key"], r["value"]) for r in stacked if r["feature"] == "prob_distr_of_30"]
    assert words == [("x", 0.5)]
    assert not any(r["feature"] == "entropy" for r in stacked)
    assert not any((r["author"], r["record_no"]) == ("Bo", 2) for r in rows(stack_features(store.compact_feature_store(records))))
    scalars = {r["feature"] for r in stacked if r["key"] == ""}
    assert scalars == {"vocabulary_size", "text_length"}


def test_pending_records_keep_the_oldest(spark):
    base = {f.name: None for f in PENDING_METRICS_SCHEMA.fields}
    def rec(path, no, v):
        r = dict(base, path=path, record_no=no, vocabulary_size=v, text_length=10)
        return tuple(r[f.name] for f in PENDING_METRICS_SCHEMA.fields)
    p = "hdfs://nn.example:8020/stylo/unknown/b1/Ann%20Lee___The%20Book"
    pending = spark.createDataFrame([rec(p, 1, 7), rec(p, 0, 5), rec(p, 0, 5), rec("x/y/untitled", 0, 3)], PENDING_METRICS_SCHEMA)
    got = rows(store.read_pending_records(pending), "path")
    assert [(r["doc_name"], r["author"], r["vocabulary_size"]) for r in got] == [
        ("Ann Lee___The Book", "Ann Lee", 5),
        ("untitled", None, 3),
    ]


def test_quarantine_keeps_each_broken_record_once_with_its_rules(records):
    got = rows(store.quarantine_records(records), "author", "record_no")
    assert [(r["author"], r["record_no"], r["rules"]) for r in got] == [
        ("Bo", 0, ["prob_range", "v_gt_t"]),
        ("Bo", 1, ["gap_order", "sentence_order"]),
    ]
