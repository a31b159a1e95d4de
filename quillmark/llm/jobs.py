"""The corpus operators bound to a folder of tables, with the settings used in production.

Each job takes a ``SparkSession`` and a folder holding the tables it names,
runs over whole tables and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from quillmark.llm import (
    decontamination,
    language,
    mixing,
    neighbours,
    quality,
    resampling,
    secret_scan,
    simhash,
    suffix_tree,
    url_rules,
    vector_codes,
    warc,
)
from quillmark.llm.tables import fold, new_folder, read_table

# Training curricula, dealt to the sources in turn.  Their weights average 5, 2 and 1: the first group
# leads early in training, the third enters late.
CURRICULA = (
    ((0.0, 6.0), (0.5, 4.0)),
    ((0.0, 2.0),),
    ((0.0, 0.5), (0.5, 1.5)),
)
# Site rules of the URL filter: verdict, host and start of the path.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Every fifth document is held out to test learned models.
HOLD_OUT_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 7


def mix_sources(spark, tables_dir):
    """Every document of ``documents`` with the words a training mix takes of it, in training order."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.repeating_schedule(docs, CURRICULA))
    return mixing.training_order(mixed.select("doc_id", "size", "source_size", "target", "taken", "position"))


def learn_quality(docs, labels):
    """The quality classifier, learned from documents and labels that are not held out."""
    return quality.learn_quality(docs.where(fold("doc_id", HOLD_OUT_FOLDS) != 0), labels.where(fold("doc_id", HOLD_OUT_FOLDS) != 0))


def score_quality(spark, tables_dir):
    """The quality score of every document of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id", (fold("doc_id", HOLD_OUT_FOLDS) == 0).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.KEEP_SCORE).cast("int"))


def learn_languages(docs):
    """Language profiles, learned from documents that are not held out."""
    return language.learn_profiles(docs.where(fold("doc_id", HOLD_OUT_FOLDS) != 0))


def identify_languages(spark, tables_dir):
    """The language of every document of ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.language_of(F.col("text"), learn_languages(docs)).alias("found")
    scored = docs.select("doc_id", (fold("doc_id", HOLD_OUT_FOLDS) == 0).alias("held_out"), found)
    return scored.select("doc_id", "held_out", "found.lang_pred", "found.score")


def find_contamination(spark, tables_dir):
    """The items of ``benchmark`` that stand in ``documents``."""
    return decontamination.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def find_near_duplicates(spark, tables_dir):
    """The SimHash fingerprint and near-duplicate group of every document of ``documents``."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def score_language_model(spark, tables_dir):
    """The language-model score of every document of ``documents``, learned from six of seven folds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", LANGUAGE_MODEL_FOLDS) == 2
    scored = suffix_tree.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def judge_urls(spark, tables_dir):
    """The URL filter's verdict on every page of ``pages``."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def archive_pages(spark, tables_dir):
    """Writes every page of ``pages`` to web archives, reads them back and tells how each was stored."""
    pages = read_table(spark, tables_dir, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    archives = warc.write_archives(records, new_folder(spark, "warc"))
    read = warc.read_records(warc.index_archives(archives), with_payload=False)

    def page(column):
        return F.nullif(F.element_at(F.split(column, ":"), -1), F.lit("")).cast("bigint")

    return read.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def find_near_duplicate_vectors(spark, tables_dir):
    """The near-duplicate links and group of every vector of ``embeddings``."""
    return neighbours.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def scan_secrets(spark, tables_dir):
    """Where secrets stand in every document of ``documents``, and how many there are of each known form."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != secret_scan.ENTROPY)
    counts = [
        F.size(F.filter("found", lambda s: s["kind"] == F.lit(kind))).cast("bigint").alias(f"n_{kind}")
        for kind in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)
    ]
    digest = F.sha2(secret_scan.listed(known), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secret_scan.listed(F.col("found")).alias("spans"))


def resample_documents(spark, tables_dir):
    """Draws the documents of ``documents`` that resemble the texts of ``benchmark``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = resampling.resample(docs, read_table(spark, tables_dir, "benchmark").select("text"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def compress_vectors(spark, tables_dir):
    """A short code for every vector of ``embeddings``, with the error it makes."""
    return vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
