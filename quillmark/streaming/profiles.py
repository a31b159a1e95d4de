"""Author profiles kept current as stored feature records arrive.

Records are read as a file stream with their declared schema.  Each
micro-batch appends its records to ``records/batch=<id>`` and recomputes the
profiles of the authors it touched, from all their records so far, into
``profiles/batch=<id>``.  Compaction runs over all of an author's records, so
a later-arriving older record of a text replaces the newer one and repeated
rows count once.  The current profile of an author is the one written by the
latest batch that touched it.  Batch folders are overwritten on replay and the
checkpoint records committed batches, so a restart loses and duplicates
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.operators.profiles import author_profiles
from quillmark.schemas import METRIC_RECORDS_SCHEMA, PROFILE_COLUMNS, PROFILE_SCHEMA
from quillmark.sources.store import compact_feature_store, read_if_written


def _folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


class ProfileBatchWriter:
    """``foreachBatch`` handler that stores a batch of records and refreshes touched profiles."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(_folder(self.root, f"records/batch={batch_id}"))
        touched = batch.select("author").distinct()
        records = spark.read.schema(METRIC_RECORDS_SCHEMA).parquet(_folder(self.root, "records"))
        mine = records.join(touched, "author", "left_semi")
        profiles = author_profiles(compact_feature_store(mine))
        # Authors whose records all describe empty texts keep an empty profile.
        marker = touched.select("author", F.lit(True).alias("touched"))
        profiles.select(*PROFILE_COLUMNS).unionByName(
            marker.select(
                "author",
                F.lit(None).cast("string").alias("feature"),
                F.lit(None).cast("string").alias("key"),
                F.lit(None).cast("long").alias("n_docs"),
                F.lit(None).cast("double").alias("mu"),
                F.lit(None).cast("double").alias("sigma"),
            )
        ).write.mode("overwrite").parquet(_folder(self.root, f"profiles/batch={batch_id}"))


def run_profile_stream(
    spark: SparkSession, records_dir: str, root: str, files_per_batch: int = 1, file_glob: str = "*"
) -> None:
    """Processes every record file available in ``records_dir`` (matching ``file_glob``) and stops."""
    source = (
        spark.readStream.schema(METRIC_RECORDS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", file_glob)
        .parquet(records_dir)
    )
    query = (
        source.writeStream.foreachBatch(ProfileBatchWriter(root))
        .option("checkpointLocation", _folder(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The current profile rows of every author seen by the stream."""
    written = read_if_written(spark, _folder(root, "profiles"))
    if written is None:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    latest = written.groupBy("author").agg(F.max("batch").alias("batch"))
    return (
        written.join(latest, ["author", "batch"], "left_semi")
        .where(F.col("feature").isNotNull())
        .select(*PROFILE_COLUMNS)
    )
