"""The landing listing: uploaded files turned into a corpus of documents.

Files arrive as rows of ``(file_id, path, modification_time, length, content)``,
the shape of a binary-file scan.  A path can be uploaded more than once; the
newest upload wins.  Only ``.txt`` files are texts.

Plan shape: the newest upload of each path is chosen from the metadata alone,
and the rows to leave out go to every task by their place (file and row
number), so reading a corpus moves and sorts no content.  Jobs that tokenise
ask for ``tokenising_corpus``, whose content is shuffled exactly once, by
``file_id``: every per-document aggregate and window downstream reuses that
partitioning.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.functions.plan import fits_broadcast, materialize
from quillmark.functions.text import decode_text, last_segment, percent_decode, prefix_before, suffix_after
from quillmark.schemas import TEXT_FILES_SCHEMA

AUTHOR_SEPARATOR = "___"
# Raw text per partition of the corpus: tokenising is CPU-bound, so partitions
# are kept small enough to spread over every core, and bounded in number.
TEXT_BYTES_PER_PARTITION = 32 * 1024 * 1024
PARTITIONS_PER_CORE = 4
MAX_CORPUS_PARTITIONS = 100_000
TEXT_SUFFIX = ".txt"
KNOWN = "known"
UNKNOWN = "unknown"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Reads a landing listing stored as Parquet, with its declared schema."""
    return spark.read.schema(TEXT_FILES_SCHEMA).parquet(path)


def read_text_directory(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Lists a folder of uploaded files (any Hadoop URI) as a landing listing.

    Uses Spark's binary-file source; ``file_id`` is a hash of the path and the
    file time, so listing the same files again gives the same ids.  Paths come
    percent-encoded, as in a landing listing.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(folder)
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def declare_folder(files: DataFrame, folder: str) -> DataFrame:
    """A listing of a plain folder, with all its texts declared ``known`` or ``unknown``.

    Its paths say neither, so each becomes ``/<folder>/texts/<file name>``; of
    several uploads of one name the newest counts, as in any listing.
    """
    return files.withColumn("path", F.concat(F.lit(f"/{folder}/texts/"), last_segment(F.col("path"))))


def file_name(path: Column) -> Column:
    """The percent-decoded last segment of a path ('+' stays '+')."""
    return percent_decode(last_segment(path))


def decoded_path(path: Column) -> Column:
    """The path with its last segment percent-decoded: the identity of a document."""
    return F.concat(F.regexp_extract(path, r"^.*/", 0), file_name(path))


def folder_of(path: Column) -> Column:
    """The path segment two before the file name ('known' or 'unknown')."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= 3, F.element_at(parts, -3))


def is_text_file(name: Column) -> Column:
    return name.endswith(TEXT_SUFFIX)


def strip_text_suffix(name: Column) -> Column:
    return name.substr(F.lit(1), F.length(name) - F.lit(len(TEXT_SUFFIX)))


def latest_uploads(files: DataFrame) -> DataFrame:
    """``(file_id)`` of the newest upload of each text path.

    Reads only metadata columns.  Newest means greatest modification_time, then
    greatest file_id; repeated rows and older uploads drop out.  The grouping
    pre-aggregates on the map side, so a path uploaded many times costs one row
    per task before the shuffle.
    """
    listing = files.select(
        "file_id", "modification_time", decoded_path(F.col("path")).alias("dpath")
    ).where(is_text_file(last_segment(F.col("dpath"))))
    return listing.groupBy("dpath").agg(
        F.max_by("file_id", F.struct("modification_time", "file_id")).alias("file_id")
    ).select("file_id")


def corpus_partitions(files: DataFrame) -> int:
    """Number of partitions for the corpus, from the listing's byte counts.

    Reads only the ``length`` column.  At least a few partitions per core, one
    per ``TEXT_BYTES_PER_PARTITION`` of text, and never more than
    ``MAX_CORPUS_PARTITIONS``.
    """
    total = files.agg(F.sum("length")).first()[0] or 0
    cores = files.sparkSession.sparkContext.defaultParallelism
    by_size = -(-int(total) // TEXT_BYTES_PER_PARTITION)
    return max(1, min(MAX_CORPUS_PARTITIONS, max(by_size, PARTITIONS_PER_CORE * cores)))


def _with_places(files: DataFrame) -> DataFrame | None:
    """Adds the place of each row, ``_file`` and ``_row``; None for a listing that is not read from Parquet."""
    try:
        return files.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return None


def _kept_rows(files: DataFrame) -> DataFrame:
    """One row of the newest upload of each text path."""
    placed = _with_places(files)
    if placed is None:
        # Rows equal in file_id are copies.
        return files.join(latest_uploads(files), "file_id", "left_semi").dropDuplicates(["file_id"])
    listing = placed.select("file_id", "modification_time", decoded_path(F.col("path")).alias("dpath"), "_file", "_row")
    listing = listing.where(is_text_file(last_segment(F.col("dpath"))))
    newest = F.max(F.struct("modification_time", "file_id", "_file", "_row")).alias("newest")
    newest = listing.groupBy("dpath").agg(newest).select("newest._file", "newest._row")
    others = materialize(listing.join(newest, ["_file", "_row"], "left_anti").select("_file", "_row"))
    # Few rows are left out.  Where they are too many for every task, they are hashed and the content is still not sorted.
    others = F.broadcast(others) if fits_broadcast(others) else others.hint("shuffle_hash")
    texts = placed.where(is_text_file(file_name(F.col("path"))))
    return texts.join(others, ["_file", "_row"], "left_anti").drop("_file", "_row")


def corpus_versions(files: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The kept documents with their provenance columns.

    Columns: doc_id, path (decoded), modification_time, folder, doc_name, text.
    With ``num_partitions`` they are partitioned by document.
    """
    kept = _kept_rows(files)
    if num_partitions:
        kept = kept.repartition(num_partitions, "file_id")
    name = file_name(F.col("path"))
    return kept.select(
        F.col("file_id").alias("doc_id"),
        decoded_path(F.col("path")).alias("path"),
        "modification_time",
        folder_of(F.col("path")).alias("folder"),
        strip_text_suffix(name).alias("doc_name"),
        decode_text(F.col("content")).alias("text"),
    )


def read_corpus(files: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The landing listing as a corpus: ``(doc_id, folder, doc_name, text)``.

    Text files only, the newest upload of each path, decoded as UTF-8 with
    invalid bytes replaced and one leading byte-order mark removed.
    """
    return corpus_versions(files, num_partitions).select("doc_id", "folder", "doc_name", "text")


def tokenising_corpus(files: DataFrame) -> DataFrame:
    """The corpus partitioned by document, in as many parts as tokenising its texts needs."""
    return read_corpus(files, corpus_partitions(files))


def landing_report(files: DataFrame) -> DataFrame:
    """Counts the listing's rows by what reading the corpus does with them.

    ``kind`` is 'kept', 'not_text' (not a .txt file), 'repeated_row' (a copy of
    a row already counted) or 'superseded' (an older upload of a kept path).
    """
    listing = files.select("file_id", "path", "modification_time")
    name = last_segment(decoded_path(F.col("path")))
    winners = latest_uploads(files).withColumn("winner", F.lit(True))
    counted = (
        listing.groupBy("file_id", "path", "modification_time")
        .agg(F.count(F.lit(1)).alias("copies"))
        .join(winners, "file_id", "left")
    )
    kind = (
        F.when(~is_text_file(name), "not_text")
        .when(F.col("winner").isNotNull(), "kept")
        .otherwise("superseded")
    )
    base = counted.select(kind.alias("kind"), F.lit(1).alias("n"))
    repeats = counted.select(F.lit("repeated_row").alias("kind"), (F.col("copies") - 1).alias("n"))
    return base.unionByName(repeats).groupBy("kind").agg(F.sum("n").cast("long").alias("n_rows"))


def label_documents(corpus: DataFrame) -> DataFrame:
    """Author and title from ``<author>___<title>``; both null without the separator."""
    return corpus.select(
        "doc_id",
        "folder",
        prefix_before(F.col("doc_name"), AUTHOR_SEPARATOR).alias("author"),
        suffix_after(F.col("doc_name"), AUTHOR_SEPARATOR).alias("title"),
    )


def author_documents(labels: DataFrame) -> DataFrame:
    """Each known document with its exact author string; unlabelled ones left out."""
    return labels.where((F.col("folder") == KNOWN) & F.col("author").isNotNull()).select(
        "author", "doc_id"
    )


def distinct_authors(author_docs: DataFrame) -> DataFrame:
    """The distinct authors of the known corpus with their number of documents."""
    return author_docs.groupBy("author").agg(F.count(F.lit(1)).alias("n_docs"))
