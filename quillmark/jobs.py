"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and a folder holding ``text_files.parquet``
(the landing listing), ``metric_records.parquet`` (the feature store) and
``pending_metrics.parquet`` (records awaiting attribution), and returns the
result as a DataFrame with the documented columns.  Jobs only bind operators
to those tables; all logic lives in the operator modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillmark.functions.plan import materialize, work_dir
from quillmark.operators import approx, gaps, keyness, lexical, profiles, scoring, sentences, tokens
from quillmark.operators import features as feat
from quillmark.plans import (
    attribution,
    author_classifier,
    discovery,
    enrollment,
    evaluation,
    identities,
    passages,
    style_map,
    validation,
    verification,
)
from quillmark.streaming import landing as stream_landing
from quillmark.streaming import profiles as stream_profiles
from quillmark.schemas import STORE_COLUMNS
from quillmark.sources import landing, store


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _stream_path(tables_dir: str, name: str) -> str:
    """A table's path as a pattern, which the file stream reads whether the table is one file or a folder."""
    path = _path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_landing(spark, _path(tables_dir, "text_files"))


def metric_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_metric_records(spark, _path(tables_dir, "metric_records"))


def pending_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_pending_metrics(spark, _path(tables_dir, "pending_metrics"))


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The texts for jobs that tokenise them."""
    return landing.tokenising_corpus(text_files(spark, tables_dir))


# Landing and corpus.

def read_corpus(spark, tables_dir):
    return landing.read_corpus(text_files(spark, tables_dir))


def label_documents(spark, tables_dir):
    return landing.label_documents(read_corpus(spark, tables_dir))


def author_documents(spark, tables_dir):
    return landing.author_documents(label_documents(spark, tables_dir))


def distinct_authors(spark, tables_dir):
    return landing.distinct_authors(author_documents(spark, tables_dir))


def landing_report(spark, tables_dir):
    return landing.landing_report(text_files(spark, tables_dir))


# Lines and tokens.

def nonempty_lines(spark, tables_dir):
    return tokens.nonempty_lines(read_corpus(spark, tables_dir))


def normalize_words(spark, tables_dir):
    return tokens.normalize_words(nonempty_lines(spark, tables_dir))


def normalize_punctuated(spark, tables_dir):
    return tokens.normalize_punctuated(nonempty_lines(spark, tables_dir))


def word_tokens(spark, tables_dir):
    return tokens.word_tokens(corpus(spark, tables_dir))


def punctuated_tokens(spark, tables_dir):
    return tokens.punctuated_tokens(corpus(spark, tables_dir))


# Word statistics.

def word_counts(spark, tables_dir):
    return lexical.word_counts(corpus(spark, tables_dir))


def vocabulary_size(spark, tables_dir):
    return lexical.vocabulary_size(corpus(spark, tables_dir))


def text_length(spark, tables_dir):
    return lexical.text_length(corpus(spark, tables_dir))


def type_token_ratio(spark, tables_dir):
    return lexical.type_token_ratio(corpus(spark, tables_dir))


def word_entropy(spark, tables_dir):
    return lexical.word_entropy(corpus(spark, tables_dir))


def word_distribution(spark, tables_dir):
    return lexical.word_distribution(corpus(spark, tables_dir))


def word_probability(spark, tables_dir):
    return lexical.word_probability(corpus(spark, tables_dir))


def comma_rate(spark, tables_dir):
    return lexical.comma_rate(corpus(spark, tables_dir))


def remove_stop_words(spark, tables_dir):
    return lexical.remove_stop_words(lexical.word_distribution(corpus(spark, tables_dir)))


def rank_words(spark, tables_dir):
    return lexical.rank_words(corpus(spark, tables_dir))


def top_words(spark, tables_dir):
    return lexical.top_words(corpus(spark, tables_dir))


def most_common_word(spark, tables_dir):
    return lexical.most_common_word(corpus(spark, tables_dir))


def most_common_nonstop_word(spark, tables_dir):
    return lexical.most_common_nonstop_word(corpus(spark, tables_dir))


# Sentences.

def sentence_segments(spark, tables_dir):
    return sentences.sentence_segments(corpus(spark, tables_dir))


def sentence_lengths(spark, tables_dir):
    return sentences.sentence_lengths(corpus(spark, tables_dir))


def sentence_length_stats(spark, tables_dir):
    return sentences.sentence_length_stats(corpus(spark, tables_dir))


def sentence_length_distribution(spark, tables_dir):
    return sentences.sentence_length_distribution(corpus(spark, tables_dir))


def modal_sentence_share(spark, tables_dir):
    return sentences.modal_sentence_share(corpus(spark, tables_dir))


def rank_sentence_lengths(spark, tables_dir):
    return sentences.rank_sentence_lengths(corpus(spark, tables_dir))


# Markers and gaps.

def word_occurrences(spark, tables_dir):
    return gaps.word_occurrences(corpus(spark, tables_dir))


def comma_occurrences(spark, tables_dir):
    return gaps.comma_occurrences(corpus(spark, tables_dir))


def marker_occurrences(spark, tables_dir):
    return gaps.marker_occurrences(corpus(spark, tables_dir))


def occurrence_gaps(spark, tables_dir):
    return gaps.occurrence_gaps(corpus(spark, tables_dir))


def comma_gap_stats(spark, tables_dir):
    return gaps.comma_gap_stats(corpus(spark, tables_dir))


def mcw_gap_stats(spark, tables_dir):
    return gaps.mcw_gap_stats(corpus(spark, tables_dir))


def mcwx_gap_stats(spark, tables_dir):
    return gaps.mcwx_gap_stats(corpus(spark, tables_dir))


def word_gap_stats(spark, tables_dir):
    return gaps.word_gap_stats(corpus(spark, tables_dir))


# Feature records and the store.

def extract_features(spark, tables_dir):
    return feat.extract_features(corpus(spark, tables_dir))


def compact_feature_store(spark, tables_dir):
    return store.compact_feature_store(metric_records(spark, tables_dir))


def validate_feature_store(spark, tables_dir):
    return store.validate_feature_store(metric_records(spark, tables_dir))


def read_pending_records(spark, tables_dir):
    return store.read_pending_records(pending_metrics(spark, tables_dir))


def unify_author_names(spark, tables_dir):
    unified = identities.unify_author_names(metric_records(spark, tables_dir))
    return unified.select("stored_author", "stored_record_no", "author", "record_no", "source_file")


def stack_features(spark, tables_dir):
    return feat.stack_features(compact_feature_store(spark, tables_dir))


def _store_profiles(spark, tables_dir):
    compacted = compact_feature_store(spark, tables_dir)
    stacked = feat.stack_features(compacted)
    counts = profiles.author_doc_counts(compacted)
    return stacked, counts, compacted


def scalar_profiles(spark, tables_dir):
    stacked, _, _ = _store_profiles(spark, tables_dir)
    return profiles.scalar_profiles(stacked)


def distribution_profiles(spark, tables_dir):
    stacked, counts, _ = _store_profiles(spark, tables_dir)
    return profiles.distribution_profiles(stacked, counts)


def author_profiles(spark, tables_dir):
    return profiles.author_profiles(compact_feature_store(spark, tables_dir))


# Scoring pending records against the store.

def _best_scores(spark, tables_dir, top=1):
    """The inputs of scoring, and the scores that can be among a text's ``top`` best."""
    pending, prof, candidates = _scoring_inputs(spark, tables_dir)
    prof = materialize(prof)
    return pending, prof, scoring.score_authors(pending, prof, candidates, top=top)


def _scoring_inputs(spark, tables_dir):
    compacted = materialize(compact_feature_store(spark, tables_dir))
    prof = profiles.author_profiles(compacted)
    candidates = profiles.candidate_authors(profiles.author_doc_counts(compacted))
    pending = store.read_pending_records(pending_metrics(spark, tables_dir))
    return pending, prof, candidates


def candidate_pairs(spark, tables_dir):
    counts = profiles.author_doc_counts(compact_feature_store(spark, tables_dir))
    return scoring.candidate_pairs(read_pending_records(spark, tables_dir), profiles.candidate_authors(counts))


def match_profile(spark, tables_dir):
    pending, prof, candidates = _scoring_inputs(spark, tables_dir)
    pairs = scoring.candidate_pairs(pending, candidates)
    terms = scoring.text_terms(pending, "path")
    return scoring.match_profile(pairs, terms, prof)


def feature_similarity(spark, tables_dir):
    return scoring.feature_similarity(match_profile(spark, tables_dir))


def score_authors(spark, tables_dir, **options):
    pending, prof, candidates = _scoring_inputs(spark, tables_dir)
    return scoring.score_authors(pending, prof, candidates, **options)


def scores_by_document(spark, tables_dir):
    return scoring.scores_by_document(score_authors(spark, tables_dir, form="gathered"))


def best_author(spark, tables_dir):
    _, _, scores = _best_scores(spark, tables_dir)
    return scoring.best_author(scores)


def attribution_report(spark, tables_dir):
    pending, prof, candidates = _scoring_inputs(spark, tables_dir)
    prof = materialize(prof)
    # Winners come from the few scores that can win: finding them among all would sort every score.
    best = scoring.best_author(scoring.score_authors(pending, prof, candidates, top=1))
    return scoring.attribution_report(scoring.score_authors(pending, prof, candidates), best, pending)


def explain_verdicts(spark, tables_dir):
    return scoring.explain_verdicts(*_best_scores(spark, tables_dir, top=2))


def map_text_styles(spark, tables_dir):
    return style_map.map_text_styles(compact_feature_store(spark, tables_dir))


def verify_claimed_authors(spark, tables_dir):
    return verification.verify_claimed_authors(read_pending_records(spark, tables_dir), compact_feature_store(spark, tables_dir))


def learn_author_classifier(spark, tables_dir):
    """Learns the classifier, saves it in the shared checkpoint folder, and names the pending texts' authors with it."""
    records = materialize(compact_feature_store(spark, tables_dir))
    model_path = work_dir(spark, "author-classifier")
    author_classifier.learn_author_classifier(records, model_path)
    return author_classifier.classify_authors(read_pending_records(spark, tables_dir), records, model_path)


# Enrolment and attribution from the landing listing.

def enroll_known_texts(spark, tables_dir):
    return enrollment.enroll_known_texts(corpus(spark, tables_dir), metric_records(spark, tables_dir))


def extract_unknown_features(spark, tables_dir):
    return attribution.extract_unknown_features(corpus(spark, tables_dir))


def attribute_unknown_texts(spark, tables_dir):
    return attribution.attribute_unknown_texts(corpus(spark, tables_dir), metric_records(spark, tables_dir))


def attribute_passages(spark, tables_dir):
    return passages.attribute_passages(corpus(spark, tables_dir))


# Evaluation of attribution over the landing listing.

def _attribution(spark, tables_dir):
    run = attribution.attribution_run(corpus(spark, tables_dir), metric_records(spark, tables_dir))
    labelled = evaluation.labelled_verdicts(run.verdicts, attribution.truth_labels(corpus(spark, tables_dir)), run.candidates)
    return run, labelled


def attribution_accuracy(spark, tables_dir):
    _, labelled = _attribution(spark, tables_dir)
    return evaluation.attribution_accuracy(labelled)


def attribution_confusion(spark, tables_dir):
    _, labelled = _attribution(spark, tables_dir)
    return evaluation.attribution_confusion(labelled)


def attribution_by_feature_group(spark, tables_dir):
    docs = corpus(spark, tables_dir)
    run = attribution.scoring_inputs(docs, metric_records(spark, tables_dir))
    return evaluation.attribution_by_feature_group(run.unknown, run.profiles, run.candidates, attribution.truth_labels(docs))


def calibrate_rejection_threshold(spark, tables_dir):
    _, labelled = _attribution(spark, tables_dir)
    return evaluation.calibrate_rejection_threshold(labelled)


def _threshold(labelled) -> float:
    return float(evaluation.calibrate_rejection_threshold(labelled).first()["threshold"])


def open_set_attribution(spark, tables_dir):
    run, labelled = _attribution(spark, tables_dir)
    return evaluation.open_set_attribution(run.verdicts, _threshold(labelled))


def verdict_confidence(spark, tables_dir):
    _, labelled = _attribution(spark, tables_dir)
    return verification.verdict_confidence(best_author(spark, tables_dir), labelled)


def cluster_unknown_authors(spark, tables_dir):
    run, labelled = _attribution(spark, tables_dir)
    return discovery.cluster_unknown_authors(run, _threshold(labelled))


def leave_one_out_attribution(spark, tables_dir):
    return validation.leave_one_out_attribution(compact_feature_store(spark, tables_dir))


def update_profiles_incrementally(spark, tables_dir):
    compacted = compact_feature_store(spark, tables_dir)
    old = materialize(profiles.author_profiles(compacted))
    enrolled = enrollment.enroll_known_texts(corpus(spark, tables_dir), metric_records(spark, tables_dir))
    # Stored once: the update reads the new rows twice.
    new_rows = materialize(enrolled.where(F.col("is_new")).select(*STORE_COLUMNS))
    return profiles.update_profiles(old, new_rows)


def feature_discrimination(spark, tables_dir):
    return profiles.feature_discrimination(stack_features(spark, tables_dir))


def _author_docs(spark, tables_dir):
    docs = corpus(spark, tables_dir)
    return docs, landing.author_documents(landing.label_documents(docs))


def distinctive_author_words(spark, tables_dir):
    return keyness.distinctive_author_words(*_author_docs(spark, tables_dir))


# Approximate statistics.

def approx_author_vocabulary(spark, tables_dir):
    docs, authors = _author_docs(spark, tables_dir)
    return approx.approx_author_vocabulary(docs, authors)


def approx_corpus_top_words(spark, tables_dir):
    return approx.approx_corpus_top_words(corpus(spark, tables_dir))


def approx_sentence_length_quantiles(spark, tables_dir):
    docs, authors = _author_docs(spark, tables_dir)
    return approx.approx_sentence_length_quantiles(docs, authors)


# Streaming: each job runs its stream over everything available, then returns the current result.

# Each batch compares with all that earlier ones stored, so a backlog is taken in few.
FILES_PER_BATCH = 1_000

def stream_enroll_known_texts(spark, tables_dir):
    root = work_dir(spark, "stream-enroll")
    stream_landing.run_landing_stream(
        spark, _stream_path(tables_dir, "text_files"), metric_records(spark, tables_dir), root, attribute=False,
        files_per_batch=FILES_PER_BATCH,
    )
    return stream_landing.stream_enrolled(spark, root)


def stream_attribute_unknown_texts(spark, tables_dir):
    root = work_dir(spark, "stream-attribute")
    stream_landing.run_landing_stream(
        spark, _stream_path(tables_dir, "text_files"), metric_records(spark, tables_dir), root, files_per_batch=FILES_PER_BATCH
    )
    return stream_landing.stream_verdicts(spark, root)


def stream_author_profiles(spark, tables_dir):
    root = work_dir(spark, "stream-profiles")
    stream_profiles.run_profile_stream(spark, _stream_path(tables_dir, "metric_records"), root, files_per_batch=FILES_PER_BATCH)
    return stream_profiles.current_profiles(spark, root)
