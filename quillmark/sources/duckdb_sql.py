"""DuckDB SQL stating what the landing and store readers return, for tests of our own.

Each constant is a query over views named ``text_files``, ``metric_records``
and ``pending_metrics``.  The relations ending in ``_REL`` are building blocks
that the query constants and the other SQL modules compose.
"""

# The text of an upload: UTF-8, each invalid byte as U+FFFD, one leading BOM removed.
# Invalid files are repaired byte by byte in hex: every byte >= 0x80 becomes EF BF BD.
DECODED_TEXT_EXPR = r"""
regexp_replace(
  CASE WHEN try(decode(content)) IS NOT NULL THEN decode(content, 'replace')
  ELSE decode(unhex(replace(regexp_replace(
         regexp_replace(hex(content), '([0-7][0-9A-F])|([89A-F][0-9A-F])', '\1Z\2', 'g'),
         'Z[89A-F][0-9A-F]', 'EFBFBD', 'g'), 'Z', '')))
  END, '^\x{FEFF}', '')
"""

NAME_EXPR = "url_decode(regexp_extract(path, '[^/]*$'))"

CORPUS_REL = f"""
SELECT file_id AS doc_id,
       regexp_extract(path, '^.*/') || {NAME_EXPR} AS path,
       modification_time,
       string_split(path, '/')[-3] AS folder,
       {NAME_EXPR}[1:-5] AS doc_name,
       {DECODED_TEXT_EXPR} AS text
FROM (SELECT DISTINCT ON (file_id) * FROM text_files ORDER BY file_id)
WHERE ends_with({NAME_EXPR}, '.txt')
QUALIFY row_number() OVER (
  PARTITION BY regexp_extract(path, '^.*/') || {NAME_EXPR}
  ORDER BY modification_time DESC, file_id DESC) = 1
"""

READ_CORPUS_SQL = f"SELECT doc_id, folder, doc_name, text FROM ({CORPUS_REL})"

LABELS_REL = f"""
SELECT doc_id, folder, doc_name,
       CASE WHEN strpos(doc_name, '___') > 0 THEN split_part(doc_name, '___', 1) END AS author,
       CASE WHEN strpos(doc_name, '___') > 0 THEN doc_name[strpos(doc_name, '___') + 3:] END AS title
FROM ({CORPUS_REL})
"""

LABEL_DOCUMENTS_SQL = f"SELECT doc_id, folder, author, title FROM ({LABELS_REL})"

AUTHOR_DOCUMENTS_REL = f"SELECT author, doc_id FROM ({LABELS_REL}) WHERE folder = 'known' AND author IS NOT NULL"

AUTHOR_DOCUMENTS_SQL = AUTHOR_DOCUMENTS_REL

DISTINCT_AUTHORS_SQL = f"SELECT author, count(*)::BIGINT AS n_docs FROM ({AUTHOR_DOCUMENTS_REL}) GROUP BY author"

SCALARS = [
    "vocabulary_size", "text_length", "v_t", "entropy", "avg_sentence_len", "max_sentence_len",
    "min_sentence_len", "prob_most_freq_sen", "prob_of_the_most_common_word",
    "prob_of_the_most_common_word_x", "prob_of_the", "prob_of_comma", "avg_dist_consec_comma",
    "min_dist_consec_comma", "max_dist_consec_comma", "avg_dist_consec_mcw", "min_dist_consec_mcw",
    "max_dist_consec_mcw", "avg_dist_consec_mcwx", "min_dist_consec_mcwx", "max_dist_consec_mcwx",
    "avg_dist_consec_the", "min_dist_consec_the", "max_dist_consec_the",
]
FEATURES = ", ".join(SCALARS + ["prob_distr_freq_sen", "prob_distr_of_30"])

READ_PENDING_RECORDS_SQL = f"""
SELECT path, url_decode(regexp_extract(path, '[^/]*$')) AS doc_name,
       CASE WHEN strpos(url_decode(regexp_extract(path, '[^/]*$')), '___') > 0
            THEN split_part(url_decode(regexp_extract(path, '[^/]*$')), '___', 1) END AS author,
       {FEATURES}
FROM (SELECT DISTINCT * FROM pending_metrics)
QUALIFY row_number() OVER (PARTITION BY path ORDER BY record_no) = 1
"""

COMPACT_STORE_REL = """
SELECT * FROM (SELECT DISTINCT * FROM metric_records)
QUALIFY row_number() OVER (
  PARTITION BY author, source_file, CASE WHEN source_file IS NULL THEN record_no END
  ORDER BY record_no) = 1
"""

COMPACT_FEATURE_STORE_SQL = f"SELECT author, record_no, source_file, {FEATURES} FROM ({COMPACT_STORE_REL})"


def _in_unit(col: str) -> str:
    return f"(NOT isnan({col}) AND ({col} < 0 OR {col} > 1))"


def _above(a: str, b: str) -> str:
    return f"coalesce(NOT isnan({a}) AND NOT isnan({b}) AND {a} > {b}, false)"


_PROBS = ["v_t", "prob_most_freq_sen", "prob_of_the_most_common_word", "prob_of_the_most_common_word_x", "prob_of_the"]
_GAPS = " OR ".join(
    f"{_above(f'min_dist_consec_{m}', f'avg_dist_consec_{m}')} OR {_above(f'avg_dist_consec_{m}', f'max_dist_consec_{m}')}"
    for m in ("comma", "mcw", "mcwx", "the")
)

VALIDATE_FEATURE_STORE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM metric_records),
flags AS (
  SELECT author, record_no,
    coalesce(vocabulary_size > text_length, false) AS v_gt_t,
    coalesce({' OR '.join(_in_unit(c) for c in _PROBS)}, false)
      OR coalesce(len(list_filter(prob_distr_freq_sen, lambda e: {_in_unit('e.prob')})) > 0, false)
      OR coalesce(len(list_filter(prob_distr_of_30, lambda e: {_in_unit('e.prob')})) > 0, false) AS prob_range,
    {_above('min_sentence_len', 'avg_sentence_len')} OR {_above('avg_sentence_len', 'max_sentence_len')} AS sentence_order,
    {_GAPS} AS gap_order
  FROM r)
SELECT DISTINCT author, record_no, rule FROM (
  SELECT author, record_no, 'v_gt_t' AS rule FROM flags WHERE v_gt_t
  UNION ALL SELECT author, record_no, 'prob_range' FROM flags WHERE prob_range
  UNION ALL SELECT author, record_no, 'sentence_order' FROM flags WHERE sentence_order
  UNION ALL SELECT author, record_no, 'gap_order' FROM flags WHERE gap_order)
"""

LANDING_REPORT_SQL = f"""
WITH listed AS (
  SELECT file_id, path, modification_time, count(*) AS copies,
         regexp_extract(path, '^.*/') || {NAME_EXPR} AS dpath, ends_with({NAME_EXPR}, '.txt') AS is_text
  FROM text_files GROUP BY file_id, path, modification_time),
kept AS (
  SELECT file_id FROM listed WHERE is_text
  QUALIFY row_number() OVER (PARTITION BY dpath ORDER BY modification_time DESC, file_id DESC) = 1)
SELECT kind, sum(n)::BIGINT AS n_rows FROM (
  SELECT CASE WHEN NOT is_text THEN 'not_text' WHEN file_id IN (SELECT file_id FROM kept) THEN 'kept'
              ELSE 'superseded' END AS kind, 1 AS n FROM listed
  UNION ALL SELECT 'repeated_row', copies - 1 FROM listed)
GROUP BY kind
"""
