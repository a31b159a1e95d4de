"""Enrolment: new documents only, record numbers, idempotent reruns and batches."""

from helpers import assert_same, rows
from quillmark import jobs
from quillmark.sources import store


def test_new_rows_continue_record_numbers(spark, sf01):
    enrolled = rows(jobs.enroll_known_texts(spark, sf01), "author", "record_no")
    keys = [(r["author"], r["record_no"]) for r in enrolled]
    assert len(keys) == len(set(keys))
    by_author = {}
    for r in enrolled:
        by_author.setdefault(r["author"], []).append(r)
    for author, recs in by_author.items():
        old = [r["record_no"] for r in recs if not r["is_new"]]
        new = sorted((r for r in recs if r["is_new"]), key=lambda r: r["record_no"])
        start = (max(old) + 1) if old else 0
        assert [r["record_no"] for r in new] == list(range(start, start + len(new)))
        assert [r["source_file"] for r in new] == sorted(r["source_file"] for r in new)
    stored = {(r["author"], r["source_file"]) for r in enrolled if not r["is_new"] and r["source_file"]}
    assert not any((r["author"], r["source_file"]) in stored for r in enrolled if r["is_new"])


def _copy_tables(spark, sf, root):
    spark.read.parquet(f"{sf}/metric_records.parquet").write.parquet(f"{root}/store/batch=initial")
    return f"{root}/store"


def test_unknown_features_and_verdicts_round_trip(spark, sf001, scratch):
    from quillmark.plans import attribution

    landing_path = f"{sf001}/text_files.parquet"
    attribution.run_extract_unknown(spark, landing_path, f"{scratch}/unknown")
    written = spark.read.parquet(f"{scratch}/unknown")
    expected = jobs.extract_unknown_features(spark, sf001)
    assert_same(rows(written, "doc_id"), rows(expected, "doc_id"))
    attribution.run_attribution(spark, landing_path, f"{sf001}/metric_records.parquet", f"{scratch}/verdicts")
    verdicts = spark.read.parquet(f"{scratch}/verdicts")
    assert_same(rows(verdicts, "doc_id"), rows(jobs.attribute_unknown_texts(spark, sf001), "doc_id"))
