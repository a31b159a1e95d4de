"""The feature store of known authors and the records of texts awaiting attribution.

Stores are Parquet tables.  Writes go through Spark's commit protocol, so a
failed job leaves no partial table behind; appends are written as one folder
per batch so that a replayed batch overwrites its own output and never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quillmark.functions.text import last_segment, percent_decode, prefix_before
from quillmark.schemas import (
    FEATURE_COLUMNS,
    LIST_FEATURES,
    METRIC_RECORDS_SCHEMA,
    PENDING_METRICS_SCHEMA,
    STORE_COLUMNS,
)
from quillmark.sources.landing import AUTHOR_SEPARATOR


def read_metric_records(spark: SparkSession, path: str) -> DataFrame:
    """Reads stored feature records with their declared schema."""
    return spark.read.schema(METRIC_RECORDS_SCHEMA).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        # A folder without data files has no schema to tell.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_or_start_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature records at ``path``, or none if there is no store yet."""
    found = read_if_written(spark, path, METRIC_RECORDS_SCHEMA)
    return spark.createDataFrame([], METRIC_RECORDS_SCHEMA) if found is None else found


def read_pending_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Reads the stored records of texts awaiting attribution with their declared schema."""
    return spark.read.schema(PENDING_METRICS_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Writes a result as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def compact_feature_store(records: DataFrame) -> DataFrame:
    """One record per stored document.

    Copies (rows equal in author and record_no) count once; a text enrolled
    twice under the same author and source_file keeps its oldest record; legacy
    rows without a source_file are each kept.  Nothing else changes.

    The window is keyed by (author, source_file), so even an author holding a
    large share of the store spreads over many tasks; legacy rows get a key of
    their own instead of sharing one null group.
    """
    document = F.struct(
        F.col("source_file"), F.when(F.col("source_file").isNull(), F.col("record_no")).alias("legacy_no")
    )
    keyed = records.withColumn("_document", document)
    oldest = Window.partitionBy("author", "_document").orderBy("record_no")
    return (
        keyed.withColumn("_rn", F.row_number().over(oldest))
        .where(F.col("_rn") == 1)
        .select(*STORE_COLUMNS)
    )


def _known(value) -> F.Column:
    """A value that can break a rule: neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def _outside_unit(value) -> F.Column:
    return _known(value) & ((value < 0) | (value > 1))


def validate_feature_store(records: DataFrame) -> DataFrame:
    """``(author, record_no, rule)`` for every record and law it breaks.

    Rules: 'v_gt_t', 'prob_range', 'sentence_order', 'gap_order'.  Null and NaN
    values break nothing; prob_of_comma is not checked, since it may exceed 1.
    """
    c = F.col
    probs = ["v_t", "prob_most_freq_sen", "prob_of_the_most_common_word", "prob_of_the_most_common_word_x", "prob_of_the"]
    list_bad = [
        F.exists(F.coalesce(c(name), F.array()), lambda e: _outside_unit(e["prob"]))
        for name in LIST_FEATURES
    ]
    prob_bad = F.lit(False)
    for name in probs:
        prob_bad = prob_bad | F.coalesce(_outside_unit(c(name)), F.lit(False))
    for bad in list_bad:
        prob_bad = prob_bad | F.coalesce(bad, F.lit(False))

    def above(a, b):
        return F.coalesce(_known(c(a)) & _known(c(b)) & (c(a) > c(b)), F.lit(False))

    def order_bad(prefix_min, mid, prefix_max):
        return above(prefix_min, mid) | above(mid, prefix_max)

    gap_bad = F.lit(False)
    for marker in ("comma", "mcw", "mcwx", "the"):
        gap_bad = gap_bad | order_bad(
            f"min_dist_consec_{marker}", f"avg_dist_consec_{marker}", f"max_dist_consec_{marker}"
        )
    rules = F.array(
        F.when(F.coalesce(c("vocabulary_size") > c("text_length"), F.lit(False)), F.lit("v_gt_t")),
        F.when(prob_bad, F.lit("prob_range")),
        F.when(order_bad("min_sentence_len", "avg_sentence_len", "max_sentence_len"), F.lit("sentence_order")),
        F.when(gap_bad, F.lit("gap_order")),
    )
    broken = records.select("author", "record_no", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
    return broken.dropDuplicates(["author", "record_no", "rule"])


def quarantine_records(records: DataFrame) -> DataFrame:
    """The distinct stored records that break at least one law, with their rules."""
    broken = validate_feature_store(records).groupBy("author", "record_no").agg(
        F.sort_array(F.collect_set("rule")).alias("rules")
    )
    return records.dropDuplicates(["author", "record_no"]).join(broken, ["author", "record_no"])


def read_pending_records(pending: DataFrame) -> DataFrame:
    """One record per text awaiting attribution: the oldest (smallest record_no) per path.

    Adds doc_name (the decoded last path segment) and the author written in
    that name (null without '___'); this is the file's label, not a verdict.
    """
    oldest = Window.partitionBy("path").orderBy("record_no")
    first = pending.withColumn("_rn", F.row_number().over(oldest)).where(F.col("_rn") == 1)
    doc_name = percent_decode(last_segment(F.col("path")))
    return first.select(
        "path",
        doc_name.alias("doc_name"),
        prefix_before(doc_name, AUTHOR_SEPARATOR).alias("author"),
        *FEATURE_COLUMNS,
    )


__all__ = [
    "read_metric_records",
    "read_pending_metrics",
    "write_table",
    "compact_feature_store",
    "validate_feature_store",
    "quarantine_records",
    "read_pending_records",
]
