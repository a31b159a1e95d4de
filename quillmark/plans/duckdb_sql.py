"""DuckDB SQL stating what the store, profile, scoring and end-to-end jobs return, for tests of our own.

Built on :mod:`quillmark.sources.duckdb_sql` and :mod:`quillmark.operators.duckdb_sql`.
"""

from quillmark.operators.duckdb_sql import FEATURES_REL, LINES_REL, SPACE, W_LINE_EXPR, WORD_TOKENS_REL
from quillmark.sources.duckdb_sql import AUTHOR_DOCUMENTS_REL, COMPACT_STORE_REL, CORPUS_REL, LABELS_REL, READ_PENDING_RECORDS_SQL, SCALARS

LISTS = "('prob_distr_freq_sen', 'prob_distr_of_30')"
FEATURE_COLS = ", ".join(SCALARS + ["prob_distr_freq_sen", "prob_distr_of_30"])


def stacked_rel(source: str, ids: str) -> str:
    """Terms (feature, key, value) of the non-empty feature rows of ``source``, keyed by ``ids``."""
    scalars = "\nUNION ALL ".join(
        f"SELECT {ids}, '{c}' AS feature, '' AS key, {c}::DOUBLE AS value FROM src "
        f"WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)"
        for c in SCALARS
    )
    lists = f"""
UNION ALL SELECT {ids}, 'prob_distr_freq_sen', e.length::VARCHAR, sum(e.prob) FROM
  (SELECT {ids}, unnest(prob_distr_freq_sen) AS e FROM src)
  WHERE e.length IS NOT NULL AND e.prob IS NOT NULL AND NOT isnan(e.prob) GROUP BY ALL
UNION ALL SELECT {ids}, 'prob_distr_of_30', e.word, sum(e.prob) FROM
  (SELECT {ids}, unnest(prob_distr_of_30) AS e FROM src)
  WHERE e.word IS NOT NULL AND e.prob IS NOT NULL AND NOT isnan(e.prob) GROUP BY ALL
"""
    return f"WITH src AS (SELECT * FROM ({source}) WHERE text_length > 0) {scalars} {lists}"


STACK_FEATURES_SQL = stacked_rel(COMPACT_STORE_REL, "author, record_no")


def profiles_rel(store: str) -> str:
    """Scalar and zero-padded distribution profiles of a store relation (one row per document)."""
    return f"""
WITH s AS ({stacked_rel(store, "author, record_no")}),
counts AS (SELECT author, count(*) AS n FROM ({store}) WHERE text_length > 0 GROUP BY author),
scal AS (
  SELECT author, feature, '' AS key, count(value)::BIGINT AS n_docs,
         CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS mu,
         CASE WHEN count(value) < 2 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE stddev_samp(value) END AS sigma
  FROM s WHERE feature NOT IN {LISTS} GROUP BY author, feature),
dist AS (
  SELECT author, feature, key, count(value) AS m, avg(value) AS a, var_pop(value) AS v, min(value) AS lo, max(value) AS hi
  FROM s WHERE feature IN {LISTS} GROUP BY author, feature, key)
SELECT * FROM scal
UNION ALL
SELECT author, feature, key, n::BIGINT AS n_docs,
       CASE WHEN m = n AND lo = hi THEN lo ELSE a * m / n END AS mu,
       CASE WHEN n < 2 THEN NULL WHEN m = n AND lo = hi THEN 0.0
            ELSE sqrt(greatest(m * v + a * a * m * (n - m) / n, 0.0) / (n - 1)) END AS sigma
FROM dist JOIN counts USING (author)
"""


def _profile_part(store: str, scalar: bool) -> str:
    cond = f"feature {'NOT ' if scalar else ''}IN {LISTS}"
    cols = "author, feature, n_docs, mu, sigma" if scalar else "author, feature, key, n_docs, mu, sigma"
    return f"SELECT {cols} FROM ({profiles_rel(store)}) WHERE {cond}"


SCALAR_PROFILES_SQL = _profile_part(COMPACT_STORE_REL, True)
DISTRIBUTION_PROFILES_SQL = _profile_part(COMPACT_STORE_REL, False)
AUTHOR_PROFILES_SQL = profiles_rel(COMPACT_STORE_REL)


def candidates_rel(store: str) -> str:
    return f"SELECT author FROM ({store}) WHERE text_length > 0 GROUP BY author HAVING count(*) >= 2"


SIM = """CASE WHEN mu IS NULL OR sigma IS NULL THEN 0.0
     WHEN sigma = 0 THEN CASE WHEN x = mu THEN 1.0 ELSE 0.0 END
     ELSE exp(-(((x - mu) / sigma) ^ 2) / 2) END"""


def matched_rel(texts: str, id_col: str, store: str) -> str:
    """Every (text, candidate, term) with the profile's mu and sigma (null when the profile lacks the key)."""
    return f"""
WITH t AS ({stacked_rel(texts, id_col)}),
c AS ({candidates_rel(store)}),
p AS ({profiles_rel(store)}),
pairs AS (SELECT DISTINCT t.{id_col}, c.author FROM t, c)
SELECT pairs.{id_col}, pairs.author, t.feature, t.key, t.value AS x, p.mu, p.sigma
FROM pairs JOIN t USING ({id_col})
LEFT JOIN p ON p.author = pairs.author AND p.feature = t.feature AND p.key = t.key
"""


def scores_rel(texts: str, id_col: str, store: str) -> str:
    return f"""
SELECT {id_col}, author, round_even(100.0 * sum({SIM}) / count(*), 3) AS score
FROM ({matched_rel(texts, id_col, store)}) GROUP BY {id_col}, author
"""


def best_rel(scores: str, id_col: str) -> str:
    return f"""
SELECT {id_col}, CASE WHEN score > 0 THEN author END AS best_author, score FROM ({scores})
QUALIFY row_number() OVER (PARTITION BY {id_col} ORDER BY score DESC, author) = 1
"""


PENDING = READ_PENDING_RECORDS_SQL
CANDIDATE_PAIRS_SQL = f"""
SELECT p.path, c.author FROM ({PENDING}) p, ({candidates_rel(COMPACT_STORE_REL)}) c WHERE p.text_length > 0
"""
MATCH_PROFILE_SQL = matched_rel(PENDING, "path", COMPACT_STORE_REL)
FEATURE_SIMILARITY_SQL = f"SELECT path, author, feature, key, {SIM} AS similarity FROM ({MATCH_PROFILE_SQL})"
SCORE_AUTHORS_SQL = scores_rel(PENDING, "path", COMPACT_STORE_REL)
SCORES_BY_DOCUMENT_SQL = f"""
SELECT path, list({{'author': author, 'score': score}} ORDER BY author) AS scores FROM ({SCORE_AUTHORS_SQL}) GROUP BY path
"""
BEST_AUTHOR_SQL = best_rel(SCORE_AUTHORS_SQL, "path")
ATTRIBUTION_REPORT_SQL = f"""
SELECT s.path, p.doc_name, s.author, s.score, coalesce(s.author = b.best_author, false) AS is_best
FROM ({SCORE_AUTHORS_SQL}) s JOIN ({BEST_AUTHOR_SQL}) b USING (path) JOIN ({PENDING}) p USING (path)
"""

EXPLAIN_VERDICTS_SQL = f"""
WITH similarities AS MATERIALIZED ({FEATURE_SIMILARITY_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, author) AS place
  FROM (SELECT path, author, round_even(100.0 * sum(similarity) / count(*), 3) AS score FROM similarities GROUP BY path, author)),
verdicts AS (
  SELECT a.path, a.author AS best_author, b.author AS rival FROM ranked a JOIN ranked b USING (path)
  WHERE a.place = 1 AND b.place = 2 AND a.score > 0)
SELECT path, v.best_author, v.rival, b.feature, b.key,
       100 * (b.similarity - r.similarity) / count(*) OVER (PARTITION BY path) AS lead
FROM verdicts v JOIN similarities b USING (path) JOIN similarities r USING (path, feature, key)
WHERE b.author = v.best_author AND r.author = v.rival
"""

ENROLLED_REL = f"""
WITH store AS ({COMPACT_STORE_REL}),
labels AS ({LABELS_REL}),
feats AS ({FEATURES_REL}),
new AS (
  SELECT l.doc_id, l.author, l.doc_name, l.doc_name || '.txt' AS source_file FROM labels l
  WHERE l.folder = 'known' AND l.author IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM store s WHERE s.author = l.author AND s.source_file = l.doc_name || '.txt')),
base AS (SELECT author, max(record_no) + 1 AS b FROM store GROUP BY author),
numbered AS (
  SELECT new.*, coalesce(base.b, 0) + row_number() OVER (PARTITION BY new.author ORDER BY doc_name, doc_id) - 1 AS record_no
  FROM new LEFT JOIN base USING (author))
SELECT author, record_no, source_file, {FEATURE_COLS}, false AS is_new FROM store
UNION ALL
SELECT n.author, n.record_no::BIGINT, n.source_file, {", ".join("f." + c for c in FEATURE_COLS.split(", "))}, true
FROM numbered n JOIN feats f USING (doc_id)
"""
ENROLL_KNOWN_TEXTS_SQL = ENROLLED_REL
ENROLLED_STORE = f"SELECT * EXCLUDE (is_new) FROM ({ENROLLED_REL})"

UNKNOWN_REL = f"""
SELECT f.doc_id, c.doc_name, {", ".join("f." + c for c in FEATURE_COLS.split(", "))}
FROM ({FEATURES_REL}) f JOIN ({CORPUS_REL}) c USING (doc_id) WHERE c.folder = 'unknown'
"""
EXTRACT_UNKNOWN_FEATURES_SQL = UNKNOWN_REL

VERDICTS_REL = f"""
SELECT b.doc_id, u.doc_name, b.best_author, b.score
FROM ({best_rel(scores_rel(UNKNOWN_REL, "doc_id", ENROLLED_STORE), "doc_id")}) b JOIN ({UNKNOWN_REL}) u USING (doc_id)
"""
ATTRIBUTE_UNKNOWN_TEXTS_SQL = VERDICTS_REL

LABELLED_REL = f"""
SELECT v.doc_id, l.author AS true_author, v.best_author, v.score,
       l.author IN (SELECT author FROM ({candidates_rel(ENROLLED_STORE)})) AS is_candidate
FROM ({VERDICTS_REL}) v JOIN ({LABELS_REL}) l USING (doc_id) WHERE l.author IS NOT NULL
"""
ATTRIBUTION_ACCURACY_SQL = f"""
SELECT true_author AS author, is_candidate, count(*)::BIGINT AS n_texts,
       count(*) FILTER (WHERE best_author = true_author)::BIGINT AS n_correct
FROM ({LABELLED_REL}) GROUP BY ALL
"""
ATTRIBUTION_CONFUSION_SQL = f"SELECT true_author, best_author, count(*)::BIGINT AS n FROM ({LABELLED_REL}) GROUP BY ALL"

_RIGHT = """sum(CASE WHEN (d.is_candidate AND d.best_author = d.true_author AND d.score >= t.t)
             OR (NOT d.is_candidate AND (d.score < t.t OR d.best_author IS NULL)) THEN 1 ELSE 0 END)"""
THRESHOLDS_REL = f"""
WITH d AS ({LABELLED_REL}),
t AS (SELECT 0.0 AS t UNION SELECT DISTINCT score FROM d)
SELECT t.t AS threshold, {_RIGHT}::BIGINT AS n_right, (SELECT count(*) FROM d)::BIGINT AS n_docs
FROM t LEFT JOIN d ON true GROUP BY t.t
QUALIFY row_number() OVER (ORDER BY n_right DESC, t.t) = 1
"""
CALIBRATE_REJECTION_THRESHOLD_SQL = THRESHOLDS_REL
OPEN_SET_ATTRIBUTION_SQL = f"""
SELECT v.doc_id, CASE WHEN v.best_author IS NOT NULL AND v.score >= t.threshold THEN v.best_author END AS best_author,
       v.score, NOT (v.best_author IS NOT NULL AND v.score >= t.threshold) AS rejected
FROM ({VERDICTS_REL}) v, ({THRESHOLDS_REL}) t
"""

UPDATE_PROFILES_INCREMENTALLY_SQL = profiles_rel(ENROLLED_STORE)

FEATURE_DISCRIMINATION_SQL = f"""
WITH a AS (
  SELECT feature, author, count(value) AS n_a, avg(value) AS mean_a, var_pop(value) AS v_a
  FROM ({STACK_FEATURES_SQL}) WHERE feature NOT IN {LISTS} GROUP BY feature, author HAVING count(value) >= 2),
g AS (SELECT feature, count(*) AS k, sum(n_a) AS n, sum(n_a * mean_a) / sum(n_a) AS grand FROM a GROUP BY feature HAVING count(*) >= 2)
SELECT feature, k::BIGINT AS n_authors, n::BIGINT AS n_docs,
       CASE WHEN sum(n_a * v_a) > 0 THEN (sum(n_a * (mean_a - grand) ^ 2) / (k - 1)) / (sum(n_a * v_a) / (n - k)) END AS f_ratio
FROM a JOIN g USING (feature) GROUP BY feature, k, n
"""

STREAM_ENROLL_KNOWN_TEXTS_SQL = f"SELECT author, source_file, {FEATURE_COLS} FROM ({ENROLLED_REL}) WHERE is_new"
STREAM_ATTRIBUTE_UNKNOWN_TEXTS_SQL = VERDICTS_REL
STREAM_AUTHOR_PROFILES_SQL = AUTHOR_PROFILES_SQL

_OWN_STATS = f"""
WITH s AS ({STACK_FEATURES_SQL}),
docs AS (SELECT DISTINCT author, record_no FROM s),
counts AS (SELECT author, count(*) AS n FROM docs GROUP BY author),
held AS (
  SELECT d.author, d.record_no AS held_no, s.feature, s.key, s.value
  FROM docs d JOIN s ON s.author = d.author AND s.record_no <> d.record_no),
own AS (
  SELECT h.author, h.held_no, h.feature, h.key, count(h.value) AS m, avg(h.value) AS a, var_pop(h.value) AS v,
         min(h.value) AS lo, max(h.value) AS hi, c.n - 1 AS n
  FROM held h JOIN counts c USING (author) GROUP BY h.author, h.held_no, h.feature, h.key, c.n),
own_prof AS (
  SELECT author, held_no, feature, key,
    CASE WHEN feature IN {LISTS} THEN
           CASE WHEN m = n AND lo = hi THEN lo ELSE a * m / n END
         ELSE CASE WHEN lo = hi THEN lo ELSE a END END AS mu,
    CASE WHEN feature IN {LISTS} THEN
           CASE WHEN n < 2 THEN NULL WHEN m = n AND lo = hi THEN 0.0
                ELSE sqrt(greatest(m * v + a * a * m * (n - m) / n, 0.0) / (n - 1)) END
         ELSE CASE WHEN m < 2 THEN NULL WHEN lo = hi THEN 0.0 ELSE sqrt(v * m / (m - 1)) END END AS sigma
  FROM own),
full_prof AS ({profiles_rel(COMPACT_STORE_REL)}),
cand AS (SELECT author, n FROM counts),
terms AS (SELECT s.*, count(*) OVER (PARTITION BY author, record_no) AS n_terms FROM s),
own_scores AS (
  SELECT t.author, t.record_no, t.author AS cand, round_even(100.0 * sum(CASE WHEN p.mu IS NULL OR p.sigma IS NULL THEN 0.0
         WHEN p.sigma = 0 THEN CASE WHEN t.value = p.mu THEN 1.0 ELSE 0.0 END
         ELSE exp(-(((t.value - p.mu) / p.sigma) ^ 2) / 2) END) / max(t.n_terms), 3) AS score
  FROM terms t JOIN counts c ON c.author = t.author AND c.n - 1 >= 2
  LEFT JOIN own_prof p ON p.author = t.author AND p.held_no = t.record_no AND p.feature = t.feature AND p.key = t.key
  GROUP BY t.author, t.record_no),
other_scores AS (
  SELECT t.author, t.record_no, c.author AS cand, round_even(100.0 * sum(CASE WHEN p.mu IS NULL OR p.sigma IS NULL THEN 0.0
         WHEN p.sigma = 0 THEN CASE WHEN t.value = p.mu THEN 1.0 ELSE 0.0 END
         ELSE exp(-(((t.value - p.mu) / p.sigma) ^ 2) / 2) END) / max(t.n_terms), 3) AS score
  FROM terms t JOIN cand c ON c.author <> t.author AND c.n >= 2
  LEFT JOIN full_prof p ON p.author = c.author AND p.feature = t.feature AND p.key = t.key
  GROUP BY t.author, t.record_no, c.author),
all_scores AS (SELECT * FROM own_scores UNION ALL SELECT * FROM other_scores),
best AS (
  SELECT author, record_no, CASE WHEN score > 0 THEN cand END AS best_author, score FROM all_scores
  QUALIFY row_number() OVER (PARTITION BY author, record_no ORDER BY score DESC, cand) = 1)
SELECT d.author, d.record_no, b.best_author, b.score, coalesce(b.best_author = d.author, false) AS correct
FROM docs d LEFT JOIN best b USING (author, record_no)
"""
LEAVE_ONE_OUT_ATTRIBUTION_SQL = _OWN_STATS

# Passages as documents of their own: doc_id is written as doc_id:passage_no.
PASSAGES_REL = f"""
SELECT doc_id || ':' || (coalesce(before, 0) // 1000)::BIGINT AS doc_id, string_agg(line, chr(10) ORDER BY line_no) AS text FROM (
  SELECT doc_id, line_no, line, sum(len(string_split(trim(regexp_replace({W_LINE_EXPR}, '{SPACE}', ' ', 'g'), ' '), ' ')))
    OVER (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM ({LINES_REL})) GROUP BY ALL
"""
PASSAGE_FEATURES_REL = f"""
SELECT f.* EXCLUDE (doc_id), f.doc_id AS passage, split_part(f.doc_id, ':', 1)::BIGINT AS doc_id
FROM ({FEATURES_REL.replace(CORPUS_REL, PASSAGES_REL)}) f
"""
ATTRIBUTE_PASSAGES_SQL = f"""
WITH features AS MATERIALIZED ({PASSAGE_FEATURES_REL}),
known AS MATERIALIZED (SELECT a.author, f.passage AS record_no, f.* FROM features f JOIN ({AUTHOR_DOCUMENTS_REL}) a USING (doc_id)),
unknown AS MATERIALIZED (SELECT f.* FROM features f JOIN ({CORPUS_REL}) c USING (doc_id) WHERE c.folder = 'unknown')
SELECT u.doc_id, split_part(passage, ':', 2)::BIGINT AS passage_no, u.text_length AS n_words, b.best_author, b.score
FROM unknown u LEFT JOIN ({best_rel(scores_rel("SELECT * FROM unknown", "passage", "SELECT * FROM known"), "passage")}) b USING (passage)
"""

UNIFY_AUTHOR_NAMES_SQL = f"""
WITH records AS (
  SELECT DISTINCT ON (author, record_no) author AS stored_author, record_no AS stored_record_no, source_file,
         lower(trim(regexp_replace(author, '{SPACE}', ' ', 'g'), ' ')) AS folded FROM metric_records),
names AS (
  SELECT folded, stored_author AS author FROM records GROUP BY folded, stored_author
  QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, stored_author) = 1),
kept AS (
  SELECT * FROM records JOIN names USING (folded)
  QUALIFY source_file IS NULL
    OR row_number() OVER (PARTITION BY author, source_file ORDER BY stored_record_no, stored_author) = 1)
SELECT stored_author, stored_record_no, author,
       row_number() OVER (PARTITION BY author ORDER BY stored_record_no, stored_author) - 1 AS record_no, source_file
FROM kept
"""

DISTINCTIVE_AUTHOR_WORDS_SQL = f"""
WITH counts AS (
  SELECT a.author, t.token AS word, count(*) AS n FROM ({WORD_TOKENS_REL}) t JOIN ({AUTHOR_DOCUMENTS_REL}) a USING (doc_id)
  WHERE t.token <> '' GROUP BY ALL),
pairs AS (
  SELECT author, word, n::BIGINT AS n_author, (sum(n) OVER (PARTITION BY word) - n)::BIGINT AS n_others,
         sum(n) OVER (PARTITION BY author) AS a, sum(n) OVER () - a AS b FROM counts),
expected AS (SELECT *, a * (n_author + n_others) / (a + b) AS e, b * (n_author + n_others) / (a + b) AS f FROM pairs WHERE b > 0)
SELECT author, word, n_author, n_others,
       2 * (n_author * ln(n_author / e) + CASE WHEN n_others > 0 THEN n_others * ln(n_others / f) ELSE 0 END) AS g2
FROM expected WHERE n_author / a > n_others / b AND g2 >= 10.83
"""


def _group_accuracy(name: str, condition: str) -> str:
    terms = f"SELECT * FROM matched WHERE {condition}"
    scores = f"SELECT doc_id, author, round_even(100.0 * sum({SIM}) / count(*), 3) AS score FROM ({terms}) GROUP BY ALL"
    return f"""
SELECT '{name}' AS feature_group, count(*) AS n_texts, count(*) FILTER (b.best_author = t.author) AS n_correct,
       count(*) FILTER (b.best_author = t.author) / nullif(count(*), 0) AS accuracy
FROM texts t LEFT JOIN ({best_rel(scores, "doc_id")}) b USING (doc_id)
"""


_SENTENCE = "feature IN ('avg_sentence_len', 'max_sentence_len', 'min_sentence_len', 'prob_distr_freq_sen', 'prob_most_freq_sen')"
_SPACING = "contains(feature, 'dist_consec')"
ATTRIBUTION_BY_FEATURE_GROUP_SQL = f"""
WITH enrolled AS MATERIALIZED ({ENROLLED_STORE}),
unknown AS MATERIALIZED ({UNKNOWN_REL}),
matched AS MATERIALIZED ({matched_rel("SELECT * FROM unknown", "doc_id", "SELECT * FROM enrolled")}),
texts AS (
  SELECT u.doc_id, l.author FROM unknown u JOIN ({LABELS_REL}) l USING (doc_id)
  WHERE u.text_length > 0 AND l.author IN ({candidates_rel("SELECT * FROM enrolled")}))
{_group_accuracy("lexical", f"NOT {_SENTENCE} AND NOT {_SPACING}")}
UNION ALL {_group_accuracy("sentence", _SENTENCE)}
UNION ALL {_group_accuracy("spacing", _SPACING)}
"""
