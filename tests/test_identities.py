"""Merging an author's spellings: a hand-worked store, and merging again. The records are made up for the test."""

from helpers import rows
from quillmark import jobs
from quillmark.plans.identities import unify_author_names
from quillmark.plans.store_upkeep import write_unified_store
from quillmark.schemas import METRIC_RECORDS_SCHEMA, STORE_COLUMNS

RECORDS = [
    ("Ann Lee", 0, "a.txt"),
    ("Ann Lee", 0, "a.txt"),  # a repeated row
    ("Ann Lee", 3, "b.txt"),
    ("ANN  LEE", 0, None),
    ("ann\tlee ", 1, "a.txt"),  # the same text again, stored later
    ("ann\tlee ", 2, None),
    ("Änn Lee", 5, "a.txt"),  # accents count
]


def store(spark, records):
    blank = [None] * (len(STORE_COLUMNS) - 3)
    return spark.createDataFrame([(*r, *blank) for r in records], METRIC_RECORDS_SCHEMA)


def test_hand_worked_store(spark):
    got = rows(unify_author_names(store(spark, RECORDS)), "author", "record_no")
    assert [(r["stored_author"], r["stored_record_no"], r["author"], r["record_no"], r["source_file"]) for r in got] == [
        ("ANN  LEE", 0, "Ann Lee", 0, None),
        ("Ann Lee", 0, "Ann Lee", 1, "a.txt"),
        ("ann\tlee ", 2, "Ann Lee", 2, None),
        ("Ann Lee", 3, "Ann Lee", 3, "b.txt"),
        ("Änn Lee", 5, "Änn Lee", 0, "a.txt"),
    ]


def test_merging_again_changes_nothing(spark, odd, scratch):
    write_unified_store(spark, f"{odd}/metric_records.parquet", f"{scratch}/store")
    merged = spark.read.parquet(f"{scratch}/store")
    again = unify_author_names(merged)
    assert again.where("stored_author <> author or stored_record_no <> record_no").count() == 0
    assert rows(again.select(*STORE_COLUMNS), "author", "record_no") == rows(merged, "author", "record_no")
    assert merged.count() == jobs.unify_author_names(spark, odd).count() < jobs.metric_records(spark, odd).count()
