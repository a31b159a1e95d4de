"""The tables derived from a store, written and read back."""

from helpers import assert_same, rows
from pyspark.sql import functions as F

from quillmark import jobs
from quillmark.plans import store_upkeep
from quillmark.plans.attribution import write_attribution_report
from quillmark.sources.store import quarantine_records


def test_tables_read_back_as_computed(spark, odd, scratch):
    store = f"{odd}/metric_records.parquet"
    store_upkeep.write_compacted_store(spark, store, f"{scratch}/compacted")
    store_upkeep.write_profiles(spark, store, f"{scratch}/profiles")
    store_upkeep.write_quarantine(spark, store, f"{scratch}/quarantine")
    compacted = spark.read.parquet(f"{scratch}/compacted")
    assert_same(rows(compacted, "author", "record_no"), rows(jobs.compact_feature_store(spark, odd), "author", "record_no"))
    keys = ("author", "feature", "key")
    assert_same(rows(spark.read.parquet(f"{scratch}/profiles"), *keys), rows(jobs.author_profiles(spark, odd), *keys))
    broken = quarantine_records(jobs.metric_records(spark, odd))
    assert_same(rows(spark.read.parquet(f"{scratch}/quarantine"), "author", "record_no"), rows(broken, "author", "record_no"))


def test_updated_profiles_equal_those_of_the_whole_store(spark, sf001, scratch):
    whole = jobs.compact_feature_store(spark, sf001)
    later = F.pmod(F.xxhash64("author", "record_no"), F.lit(3)) == 0
    whole.where(~later).write.parquet(f"{scratch}/old")
    whole.where(later).write.parquet(f"{scratch}/new")
    store_upkeep.write_profiles(spark, f"{scratch}/old", f"{scratch}/profiles")
    store_upkeep.write_updated_profiles(spark, f"{scratch}/profiles", f"{scratch}/new", f"{scratch}/updated")
    keys = ("author", "feature", "key")
    assert_same(rows(spark.read.parquet(f"{scratch}/updated"), *keys), rows(jobs.author_profiles(spark, sf001), *keys), tol=1e-7)


def test_written_report_equals_the_job(spark, odd, scratch):
    write_attribution_report(spark, f"{odd}/pending_metrics.parquet", f"{odd}/metric_records.parquet", f"{scratch}/report")
    assert rows(spark.read.parquet(f"{scratch}/report")) == rows(jobs.attribution_report(spark, odd))
