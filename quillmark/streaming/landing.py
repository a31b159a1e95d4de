"""Continuous enrolment and attribution of files arriving in the landing area.

The landing listing is read as a file stream with its declared schema.  Each
micro-batch is processed by ``foreachBatch``:

1. its text files are reduced to the newest upload per path (within the batch);
2. known texts not yet in the starting store are extracted and written to
   ``enrolled/batch=<id>``; unknown texts to ``unknown/batch=<id>``;
3. verdicts for the batch's unknown texts are written to
   ``verdicts/batch=<id>``; when the batch enrolled new known texts, every
   unknown text seen so far is re-scored against the changed store.

Every write of a batch overwrites that batch's own folder, and the stream's
checkpoint records committed batches, so a restarted stream replays at most
the unfinished batch and never duplicates rows.  Readers see the newest
upload of every path: a re-upload replaces its path's features and verdict,
and a late (older) upload changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillmark.functions.plan import materialize
from quillmark.functions.text import prefix_before
from quillmark.operators.features import extract_features
from quillmark.operators.profiles import author_doc_counts, author_profiles, candidate_authors
from quillmark.operators.scoring import best_author, score_authors
from quillmark.schemas import FEATURE_COLUMNS, METRIC_RECORDS_SCHEMA, STORE_COLUMNS, TEXT_FILES_SCHEMA
from quillmark.sources.landing import AUTHOR_SEPARATOR, KNOWN, TEXT_SUFFIX, UNKNOWN, corpus_partitions, corpus_versions
from quillmark.sources.store import compact_feature_store, read_if_written

ENROLLED_COLUMNS = ["author", "source_file"] + FEATURE_COLUMNS
ENROLLED_SCHEMA = T.StructType([f for f in METRIC_RECORDS_SCHEMA.fields if f.name in ENROLLED_COLUMNS])
VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("doc_name", T.StringType()),
        T.StructField("best_author", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)
VERDICT_COLUMNS = VERDICT_SCHEMA.fieldNames()


def _folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _read_batches(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return read_if_written(spark, _folder(root, name))


def newest_per(df: DataFrame, *keys: str) -> DataFrame:
    """The newest row per key: greatest modification_time, then greatest doc_id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("modification_time"), F.desc("doc_id"))
    return df.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def enrolled_view(spark: SparkSession, root: str) -> DataFrame | None:
    """Enrolled features, newest upload per path, then per (author, source_file)."""
    enrolled = _read_batches(spark, root, "enrolled")
    if enrolled is None:
        return None
    return newest_per(newest_per(enrolled, "path"), "author", "source_file")


def unknown_view(spark: SparkSession, root: str) -> DataFrame | None:
    """Features of the unknown texts, newest upload per path."""
    unknown = _read_batches(spark, root, "unknown")
    return None if unknown is None else newest_per(unknown, "path")


def current_store(spark: SparkSession, root: str, start_store: DataFrame) -> DataFrame:
    """The starting store (compacted) plus everything enrolled so far, as store rows."""
    store = compact_feature_store(start_store).select(*STORE_COLUMNS)
    enrolled = enrolled_view(spark, root)
    if enrolled is None:
        return store
    added = enrolled.select(
        "author", F.lit(None).cast("long").alias("record_no"), "source_file", *FEATURE_COLUMNS
    )
    return store.unionByName(added)


def verdicts_for(unknown: DataFrame, store: DataFrame) -> DataFrame:
    """Verdicts of unknown feature rows against the profiles of ``store``."""
    # Stored once: profiles and candidates read it.
    store = materialize(store)
    profiles = author_profiles(store)
    candidates = candidate_authors(author_doc_counts(store))
    scores = score_authors(unknown, profiles, candidates, "doc_id", top=1)
    return best_author(scores, "doc_id").join(unknown.select("doc_id", "doc_name", "path"), "doc_id")


class LandingBatchWriter:
    """``foreachBatch`` handler that enrols, extracts and attributes one micro-batch."""

    def __init__(self, root: str, start_store: DataFrame, attribute: bool = True):
        self.root = root
        self.start_store = start_store
        self.attribute = attribute

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        docs = corpus_versions(batch, corpus_partitions(batch)).withColumn(
            "author", prefix_before(F.col("doc_name"), AUTHOR_SEPARATOR)
        ).cache()
        try:
            stored = compact_feature_store(self.start_store).select("author", "source_file").where(
                F.col("source_file").isNotNull()
            )
            known = (
                docs.where((F.col("folder") == KNOWN) & F.col("author").isNotNull())
                .withColumn("source_file", F.concat(F.col("doc_name"), F.lit(TEXT_SUFFIX)))
                .join(stored, ["author", "source_file"], "left_anti")
            )
            unknown = docs.where(F.col("folder") == UNKNOWN)
            targets = known.select("doc_id").unionByName(unknown.select("doc_id"))
            features = extract_features(docs.join(targets, "doc_id", "left_semi")).cache()
            meta = ["doc_id", "path", "modification_time", "doc_name"]
            new_known = known.select(*meta, "author", "source_file").join(features, "doc_id")
            n_known = new_known.count()
            if n_known:
                new_known.write.mode("overwrite").parquet(_folder(self.root, f"enrolled/batch={batch_id}"))
            new_unknown = unknown.select(*meta).join(features, "doc_id")
            if new_unknown.limit(1).count():
                new_unknown.write.mode("overwrite").parquet(_folder(self.root, f"unknown/batch={batch_id}"))
            features.unpersist()
            if self.attribute:
                self._verdicts(spark, batch_id, rescore_all=n_known > 0, batch_paths=unknown.select("path"))
        finally:
            docs.unpersist()

    def _verdicts(self, spark: SparkSession, batch_id: int, rescore_all: bool, batch_paths: DataFrame) -> None:
        current = unknown_view(spark, self.root)
        if current is None:
            return
        if not rescore_all:
            current = current.join(batch_paths, "path", "left_semi")
        store = current_store(spark, self.root, self.start_store)
        verdicts = verdicts_for(current, store)
        verdicts.write.mode("overwrite").parquet(_folder(self.root, f"verdicts/batch={batch_id}"))


def run_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    start_store: DataFrame,
    root: str,
    attribute: bool = True,
    files_per_batch: int = 1,
    file_glob: str = "*",
) -> None:
    """Processes every listing file available in ``landing_dir`` and stops.

    ``file_glob`` selects the listing's files within the folder.  ``root``
    holds the output tables and the stream checkpoint; running again with the
    same root resumes after the last committed batch.
    """
    source = (
        spark.readStream.schema(TEXT_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", file_glob)
        .parquet(landing_dir)
    )
    query = (
        source.writeStream.foreachBatch(LandingBatchWriter(root, start_store, attribute))
        .option("checkpointLocation", _folder(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_enrolled(spark: SparkSession, root: str) -> DataFrame:
    """``(author, source_file, features...)``: the rows enrolled by the stream so far."""
    view = enrolled_view(spark, root)
    if view is None:
        return spark.createDataFrame([], ENROLLED_SCHEMA)
    return view.select(*ENROLLED_COLUMNS)


def stream_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, doc_name, best_author, score)``: the current verdict of every unknown text.

    The verdict of a path is the one written by the latest batch that scored
    it, for the path's newest upload.
    """
    verdicts = _read_batches(spark, root, "verdicts")
    unknown = unknown_view(spark, root)
    if verdicts is None or unknown is None:
        return spark.createDataFrame([], VERDICT_SCHEMA)
    latest = Window.partitionBy("path").orderBy(F.desc("batch"))
    newest = verdicts.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
    return newest.join(unknown.select("doc_id"), "doc_id", "left_semi").select(*VERDICT_COLUMNS)
