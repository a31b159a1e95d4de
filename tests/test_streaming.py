"""Streaming jobs end in the same state as their batch counterparts, and restart safely."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, rows
from quillmark import jobs
from quillmark.schemas import FEATURE_COLUMNS
from quillmark.sources import landing
from quillmark.streaming import landing as stream_landing
from quillmark.streaming import profiles as stream_profiles


@pytest.fixture(scope="module")
def arrivals(spark, sf001, tmp_path_factory):
    """The listing split into three files that arrive one per micro-batch, newest uploads last."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    files = landing.read_landing(spark, f"{sf001}/text_files.parquet")
    third = F.pmod(F.col("file_id"), F.lit(3))
    for part in range(3):
        files.where(third == part).coalesce(1).write.parquet(f"{folder}/part={part}")
    return folder


def test_stream_enrolment_equals_batch(spark, sf001, arrivals, scratch):
    stream_landing.run_landing_stream(
        spark, arrivals, jobs.metric_records(spark, sf001), scratch, attribute=False, file_glob="*.parquet"
    )
    got = rows(stream_landing.stream_enrolled(spark, scratch), "author", "source_file")
    batch = jobs.enroll_known_texts(spark, sf001).where("is_new").select("author", "source_file", *FEATURE_COLUMNS)
    assert_same(got, rows(batch, "author", "source_file"))


def test_stream_verdicts_equal_batch_and_restart_is_a_no_op(spark, sf001, arrivals, scratch):
    stream_landing.run_landing_stream(spark, arrivals, jobs.metric_records(spark, sf001), scratch, file_glob="*.parquet")
    first = rows(stream_landing.stream_verdicts(spark, scratch), "doc_id")
    expected = rows(jobs.attribute_unknown_texts(spark, sf001), "doc_id")
    assert_same(first, expected)
    stream_landing.run_landing_stream(spark, arrivals, jobs.metric_records(spark, sf001), scratch, file_glob="*.parquet")
    assert_same(rows(stream_landing.stream_verdicts(spark, scratch), "doc_id"), expected)


def test_stream_profiles_equal_batch(spark, sf001, scratch, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("records"))
    records = spark.read.parquet(f"{sf001}/metric_records.parquet")
    # Newer records first and older ones later, so compaction must replace on arrival.
    records.where("record_no % 2 = 1").coalesce(1).write.parquet(f"{folder}/part=a")
    records.where("record_no % 2 = 0").coalesce(1).write.parquet(f"{folder}/part=b")
    stream_profiles.run_profile_stream(spark, folder, scratch, file_glob="*.parquet")
    got = rows(stream_profiles.current_profiles(spark, scratch), "author", "feature", "key")
    expected = rows(jobs.author_profiles(spark, sf001), "author", "feature", "key")
    assert_same(got, expected)


def test_stream_jobs_read_tables_stored_as_files_and_as_folders(spark, sf001, scratch):
    for name in ("text_files", "metric_records", "pending_metrics"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    for tables in (sf001, scratch):
        streamed = rows(jobs.stream_author_profiles(spark, tables), "author", "feature", "key")
        assert streamed
        assert_same(streamed, rows(jobs.author_profiles(spark, tables).select(*streamed[0]), "author", "feature", "key"), tol=1e-6)
    enrolled = jobs.stream_enroll_known_texts(spark, scratch).count()
    assert enrolled == jobs.stream_enroll_known_texts(spark, sf001).count() > 0


def test_a_backlog_is_enrolled_in_one_batch(spark, sf001, scratch, monkeypatch):
    spark.read.parquet(f"{sf001}/text_files.parquet").repartition(3).write.parquet(f"{scratch}/text_files.parquet")
    spark.read.parquet(f"{sf001}/metric_records.parquet").write.parquet(f"{scratch}/metric_records.parquet")
    batches = []
    monkeypatch.setattr(stream_landing.LandingBatchWriter, "__call__", lambda self, batch, batch_id: batches.append(batch_id))
    jobs.stream_enroll_known_texts(spark, scratch)
    assert batches == [0]
