"""Extracting unknown texts and naming their most likely authors.

One extraction pass serves both sides: the known texts that are new to the
store and the unknown texts are tokenised together, the result is written
once (a lineage cut in the shared checkpoint folder), and then fans out into
the enrolled store, the author profiles and the scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.functions.plan import materialize
from quillmark.functions.text import prefix_before
from quillmark.operators.features import extract_features
from quillmark.operators.profiles import author_doc_counts, author_profiles, candidate_authors
from quillmark.operators.scoring import attribution_report, best_author, score_authors
from quillmark.plans.enrollment import enroll_known_texts, new_known_documents
from quillmark.schemas import FEATURE_COLUMNS, STORE_COLUMNS
from quillmark.sources.landing import AUTHOR_SEPARATOR, UNKNOWN, declare_folder, read_landing, read_text_directory, tokenising_corpus
from quillmark.sources.store import (
    compact_feature_store,
    read_metric_records,
    read_pending_metrics,
    read_pending_records,
    write_table,
)


def extract_unknown_features(corpus: DataFrame) -> DataFrame:
    """``(doc_id, doc_name, features...)`` of every unknown-folder document, empty texts included."""
    unknown = corpus.where(F.col("folder") == UNKNOWN)
    names = unknown.select("doc_id", "doc_name")
    return extract_features(unknown).join(names, "doc_id").select("doc_id", "doc_name", *FEATURE_COLUMNS)


@dataclass
class ScoringInputs:
    """What unknown texts are scored from."""

    unknown: DataFrame  # doc_id, doc_name and the features of unknown texts
    profiles: DataFrame
    candidates: DataFrame  # author
    store: DataFrame  # the enrolled store, with is_new


@dataclass
class Attribution(ScoringInputs):
    """The pieces of one attribution run, for verdicts and their evaluation."""

    scores: DataFrame  # doc_id, author, score; only those that can be a text's best
    verdicts: DataFrame  # doc_id, doc_name, best_author, score


def scoring_inputs(corpus: DataFrame, records: DataFrame) -> ScoringInputs:
    """Enrols the known texts, profiles the store and extracts the features of the unknown texts."""
    store = compact_feature_store(records)
    new_ids = new_known_documents(corpus, store).select("doc_id")
    unknown_docs = corpus.where(F.col("folder") == UNKNOWN).select("doc_id", "doc_name")
    targets = corpus.join(new_ids.unionByName(unknown_docs.select("doc_id")), "doc_id", "left_semi")
    features = materialize(extract_features(targets))
    enrolled = materialize(enroll_known_texts(corpus, records, features=features))
    store_rows = enrolled.select(*STORE_COLUMNS)
    profiles = materialize(author_profiles(store_rows))
    candidates = candidate_authors(author_doc_counts(store_rows))
    unknown = features.join(unknown_docs, "doc_id").select("doc_id", "doc_name", *FEATURE_COLUMNS)
    return ScoringInputs(unknown, profiles, candidates, enrolled)


def attribution_run(corpus: DataFrame, records: DataFrame, **score_options) -> Attribution:
    """Scores every unknown text against the store after enrolling the known texts."""
    inputs = scoring_inputs(corpus, records)
    scores = score_authors(inputs.unknown, inputs.profiles, inputs.candidates, "doc_id", top=1, **score_options)
    verdicts = best_author(scores, "doc_id").join(inputs.unknown.select("doc_id", "doc_name"), "doc_id").select(
        "doc_id", "doc_name", "best_author", "score"
    )
    # Evaluation reads the verdicts several times; texts are scored once.
    return Attribution(**vars(inputs), scores=scores, verdicts=materialize(verdicts))


def attribute_unknown_texts(corpus: DataFrame, records: DataFrame, **score_options) -> DataFrame:
    """``(doc_id, doc_name, best_author, score)`` for every non-empty unknown text."""
    return attribution_run(corpus, records, **score_options).verdicts


def truth_labels(corpus: DataFrame) -> DataFrame:
    """``(doc_id, true_author)`` of the unknown texts whose file name names an author."""
    return corpus.where(F.col("folder") == UNKNOWN).select(
        "doc_id", prefix_before(F.col("doc_name"), AUTHOR_SEPARATOR).alias("true_author")
    ).where(F.col("true_author").isNotNull())


def run_attribution(spark: SparkSession, landing_path: str, store_path: str, verdicts_path: str) -> None:
    """Attributes the unknown texts of a landing listing and writes the verdicts table."""
    corpus = tokenising_corpus(read_landing(spark, landing_path))
    records = read_metric_records(spark, store_path)
    write_table(attribute_unknown_texts(corpus, records), verdicts_path)


def write_attribution_report(spark: SparkSession, pending_path: str, store_path: str, report_path: str) -> None:
    """Writes every candidate author's score for each text awaiting attribution, and which one wins."""
    pending = read_pending_records(read_pending_metrics(spark, pending_path))
    store = materialize(compact_feature_store(read_metric_records(spark, store_path)))
    scores = materialize(score_authors(pending, author_profiles(store), candidate_authors(author_doc_counts(store))))
    write_table(attribution_report(scores, best_author(scores), pending), report_path)


def save_unknown_features(files: DataFrame, features_path: str) -> None:
    """Extracts the unknown texts of a landing listing and writes their feature rows.

    The table is rewritten as a whole, so a re-uploaded file's newest version
    replaces its row; input files are never touched.
    """
    write_table(extract_unknown_features(tokenising_corpus(files)), features_path)


def run_extract_unknown(spark: SparkSession, landing_path: str, features_path: str) -> None:
    """Saves the features of a landing listing stored as Parquet; see ``save_unknown_features``."""
    save_unknown_features(read_landing(spark, landing_path), features_path)


def score_saved_features(spark: SparkSession, features_path: str, store_path: str, scores_path: str, verdicts_path: str) -> None:
    """Names the likely authors of texts whose features were saved earlier.

    Reads only the saved table and the store.  Writes every candidate author's
    score (doc_id, doc_name, author, score), and the verdicts (doc_id, doc_name,
    best_author, score); they equal those of scoring the texts directly.
    """
    saved = spark.read.parquet(features_path)
    store = materialize(compact_feature_store(read_metric_records(spark, store_path)))
    scores = score_authors(saved, author_profiles(store), candidate_authors(author_doc_counts(store)), "doc_id")
    names = saved.select("doc_id", "doc_name")
    write_table(scores.join(names, "doc_id").select("doc_id", "doc_name", "author", "score"), scores_path)
    verdicts = best_author(spark.read.parquet(scores_path), "doc_id").join(names, "doc_id")
    write_table(verdicts.select("doc_id", "doc_name", "best_author", "score"), verdicts_path)


def attribute_text_folder(
    spark: SparkSession, folder: str, store_path: str, features_path: str, scores_path: str, verdicts_path: str
) -> None:
    """Saves the features of a plain folder of texts, then scores them from the saved table."""
    save_unknown_features(declare_folder(read_text_directory(spark, folder), UNKNOWN), features_path)
    score_saved_features(spark, features_path, store_path, scores_path, verdicts_path)
