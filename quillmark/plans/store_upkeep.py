"""Writers of the tables derived from a feature store.

Each one reads a stored table, writes its result as Parquet to a path of its
own and leaves its input as it is, so a failed run can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from quillmark.operators.profiles import author_profiles, update_profiles
from quillmark.plans.identities import unify_author_names
from quillmark.schemas import STORE_COLUMNS
from quillmark.sources.store import compact_feature_store, quarantine_records, read_metric_records, write_table


def write_compacted_store(spark: SparkSession, store_path: str, compacted_path: str) -> None:
    """Writes the store with one record per document."""
    write_table(compact_feature_store(read_metric_records(spark, store_path)), compacted_path)


def write_profiles(spark: SparkSession, store_path: str, profiles_path: str) -> None:
    """Writes the profile of every author of the store."""
    write_table(author_profiles(compact_feature_store(read_metric_records(spark, store_path))), profiles_path)


def write_updated_profiles(spark: SparkSession, profiles_path: str, new_records_path: str, updated_path: str) -> None:
    """Writes saved profiles with newly stored records added to them.

    Reads the old profiles and the new records, never the rest of the store.
    The new records must be of documents that the old profiles do not cover.
    """
    new = compact_feature_store(read_metric_records(spark, new_records_path))
    write_table(update_profiles(spark.read.parquet(profiles_path), new), updated_path)


def write_quarantine(spark: SparkSession, store_path: str, quarantine_path: str) -> None:
    """Writes the records that break the laws of their definitions, with the rules they break."""
    write_table(quarantine_records(read_metric_records(spark, store_path)), quarantine_path)


def write_unified_store(spark: SparkSession, store_path: str, unified_path: str) -> None:
    """Writes the store with every author under one name, each with one profile from then on."""
    unified = unify_author_names(read_metric_records(spark, store_path))
    write_table(unified.select(*STORE_COLUMNS), unified_path)
