"""Declared schemas of the landing listing, the feature store and pending records."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 scalar style features, in the order of a stored feature record.
SCALAR_FEATURES = [
    "vocabulary_size",
    "text_length",
    "v_t",
    "entropy",
    "avg_sentence_len",
    "max_sentence_len",
    "min_sentence_len",
    "prob_most_freq_sen",
    "prob_of_the_most_common_word",
    "prob_of_the_most_common_word_x",
    "prob_of_the",
    "prob_of_comma",
    "avg_dist_consec_comma",
    "min_dist_consec_comma",
    "max_dist_consec_comma",
    "avg_dist_consec_mcw",
    "min_dist_consec_mcw",
    "max_dist_consec_mcw",
    "avg_dist_consec_mcwx",
    "min_dist_consec_mcwx",
    "max_dist_consec_mcwx",
    "avg_dist_consec_the",
    "min_dist_consec_the",
    "max_dist_consec_the",
]

# Integer-valued scalar features; all others are doubles.
LONG_FEATURES = {
    "vocabulary_size",
    "text_length",
    "max_sentence_len",
    "min_sentence_len",
    "min_dist_consec_comma",
    "max_dist_consec_comma",
    "min_dist_consec_mcw",
    "max_dist_consec_mcw",
    "min_dist_consec_mcwx",
    "max_dist_consec_mcwx",
    "min_dist_consec_the",
    "max_dist_consec_the",
}

SENTENCE_DISTRIBUTION = "prob_distr_freq_sen"
WORD_DISTRIBUTION = "prob_distr_of_30"
LIST_FEATURES = [SENTENCE_DISTRIBUTION, WORD_DISTRIBUTION]

# Which side of style each feature describes: words, sentences, or the spacing of marker words.
FEATURE_GROUPS = {
    "lexical": [
        "vocabulary_size",
        "text_length",
        "v_t",
        "entropy",
        WORD_DISTRIBUTION,
        "prob_of_the_most_common_word",
        "prob_of_the_most_common_word_x",
        "prob_of_the",
        "prob_of_comma",
    ],
    "sentence": ["avg_sentence_len", "max_sentence_len", "min_sentence_len", SENTENCE_DISTRIBUTION, "prob_most_freq_sen"],
    "spacing": [name for name in SCALAR_FEATURES if "_dist_consec_" in name],
}

SENTENCE_ENTRY = T.StructType(
    [T.StructField("length", T.LongType()), T.StructField("prob", T.DoubleType())]
)
WORD_ENTRY = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("prob", T.DoubleType())]
)


def _scalar_fields() -> list[T.StructField]:
    return [
        T.StructField(name, T.LongType() if name in LONG_FEATURES else T.DoubleType())
        for name in SCALAR_FEATURES
    ]


FEATURE_FIELDS = _scalar_fields() + [
    T.StructField(SENTENCE_DISTRIBUTION, T.ArrayType(SENTENCE_ENTRY)),
    T.StructField(WORD_DISTRIBUTION, T.ArrayType(WORD_ENTRY)),
]
FEATURE_COLUMNS = [f.name for f in FEATURE_FIELDS]

TEXT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

METRIC_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
    + FEATURE_FIELDS
)
STORE_COLUMNS = [f.name for f in METRIC_RECORDS_SCHEMA.fields]

PENDING_METRICS_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("record_no", T.LongType())]
    + FEATURE_FIELDS
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("n_docs", T.LongType()),
        T.StructField("mu", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
    ]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]
