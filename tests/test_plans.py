"""Plan checks: everything stays in the JVM, tokenising adds no shuffle, results ignore partitioning."""

from helpers import assert_same, rows
from quillmark import jobs
from quillmark.operators import features


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_the_main_jobs(spark, sf001):
    for job in (jobs.extract_features, jobs.author_profiles, jobs.best_author, jobs.word_counts, jobs.occurrence_gaps):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_word_counts_reuse_the_corpus_partitioning(spark, sf001):
    plan = _plan(jobs.word_counts(spark, sf001))
    # One shuffle of the content by file_id; counting words per document adds none.
    assert plan.count("Exchange hashpartitioning") == 1


def test_reading_a_corpus_moves_no_text(spark, sf001):
    plan = _plan(jobs.read_corpus(spark, sf001))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan and "Sort" not in plan


def test_sentences_are_tokenised_once(spark, sf001):
    assert _plan(jobs.sentence_lengths(spark, sf001)).count("regexp_replace(replace(lower(") == 1


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from quillmark.sources import landing

    files = landing.read_landing(spark, f"{sf001}/text_files.parquet")
    one = features.extract_features(landing.read_corpus(files, num_partitions=1))
    many = features.extract_features(landing.read_corpus(files.repartition(7), num_partitions=13))
    assert_same(rows(one, "doc_id"), rows(many, "doc_id"))


def test_author_statistics_combine_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.author_profiles(spark, sf001))
    # Partial aggregates run on the map side, so one author's many records
    # reach the shuffle as one row per task and key.
    assert "partial_avg" in plan and "partial_var_pop" in plan and "partial_stddev_samp" in plan


def test_features_sort_distinct_words_and_not_every_token(spark, sf001):
    for job in (jobs.extract_features, jobs.mcw_gap_stats, jobs.mcwx_gap_stats):
        sorts = [line for line in _plan(job(spark, sf001)).splitlines() if "Sort [" in line]
        assert sorts and not any("pos#" in line for line in sorts)


def test_tokens_are_made_once(spark, sf001):
    for job, times in ((jobs.word_tokens, 1), (jobs.punctuated_tokens, 1), (jobs.occurrence_gaps, 3)):
        plan = _plan(job(spark, sf001))
        assert plan.count("regexp_replace(replace(lower(") == times


def test_texts_are_folded_as_a_whole(spark, sf001):
    # Lower-casing each line by itself takes far longer than the whole text at once.
    for job in (jobs.word_tokens, jobs.punctuated_tokens):
        plan = _plan(job(spark, sf001))
        assert "lower(" in plan and "lower(lambda" not in plan
