"""DuckDB SQL stating what the text operators return, for tests of our own.

Built on the corpus relation of :mod:`quillmark.sources.duckdb_sql`; the
``_REL`` constants are building blocks, the others are whole queries.
"""

from quillmark.sources.duckdb_sql import CORPUS_REL

# Whitespace as Python's str.split() sees it, in DuckDB's regular-expression syntax.
SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]+"
STOP_LIST = (
    "'a','an','the','aboard','about','above','across','after','against','along','amid','among','anti','around',"
    "'as','at','before','behind','below','beneath','beside','besides','between','beyond','but','by','concerning',"
    "'considering','despite','down','during','except','excepting','excluding','following','for','from','in',"
    "'inside','into','like','minus','near','of','off','on','onto','opposite','outside','over','past','per','plus',"
    "'regarding','round','save','since','than','through','to','toward','towards','under','underneath','unlike',"
    "'until','up','upon','versus','via','with','within','without'"
)

LINES_REL = f"""
SELECT doc_id, line_no, line FROM (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
  FROM (SELECT doc_id, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS parts FROM ({CORPUS_REL})))
WHERE line <> ''
"""

NONEMPTY_LINES_SQL = f"SELECT doc_id, line_no::INTEGER AS line_no, line FROM ({LINES_REL})"

W_LINE_EXPR = "regexp_replace(replace(lower(line), '--', ' '), '[^a-z ''-]', '', 'g')"
P_LINE_EXPR = "regexp_replace(replace(lower(line), '--', ' '), '[0-9\"]', '', 'g')"

NORMALIZE_WORDS_SQL = f"SELECT doc_id, line_no::INTEGER AS line_no, {W_LINE_EXPR} AS w_line FROM ({LINES_REL})"
NORMALIZE_PUNCTUATED_SQL = f"SELECT doc_id, line_no::INTEGER AS line_no, {P_LINE_EXPR} AS p_line FROM ({LINES_REL})"


def _tokens_rel(clean: str) -> str:
    split = f"string_split(trim(regexp_replace({clean}, '{SPACE}', ' ', 'g'), ' '), ' ')"
    return f"""
SELECT doc_id, (generate_subscripts(tokens, 1) - 1)::INTEGER AS pos, unnest(tokens) AS token FROM (
  SELECT doc_id, flatten(list(parts ORDER BY line_no)) AS tokens
  FROM (SELECT doc_id, line_no, {split} AS parts FROM ({LINES_REL}))
  GROUP BY doc_id)
"""


WORD_TOKENS_REL = _tokens_rel(W_LINE_EXPR)
PUNCT_TOKENS_REL = _tokens_rel(P_LINE_EXPR)
WORD_TOKENS_SQL = WORD_TOKENS_REL
PUNCTUATED_TOKENS_SQL = PUNCT_TOKENS_REL

# Per document: T and the counts of its distinct words (documents without tokens have T = 0).
DOCS_REL = f"""
SELECT c.doc_id, coalesce(t.n, 0)::BIGINT AS T FROM ({CORPUS_REL}) c
LEFT JOIN (SELECT doc_id, count(*) AS n FROM ({WORD_TOKENS_REL}) GROUP BY doc_id) t USING (doc_id)
"""

COUNTS_REL = f"""
SELECT doc_id, token, count(*)::BIGINT AS n FROM ({WORD_TOKENS_REL}) GROUP BY doc_id, token
"""

DISTRIBUTION_REL = f"""
SELECT c.doc_id, c.token, c.n, c.n / d.T AS prob,
       row_number() OVER (PARTITION BY c.doc_id ORDER BY c.n DESC, c.token) AS rank
FROM ({COUNTS_REL}) c JOIN ({DOCS_REL}) d USING (doc_id)
"""

WORD_COUNTS_SQL = f"SELECT doc_id, token, n FROM ({COUNTS_REL})"
VOCABULARY_SIZE_SQL = f"""
SELECT d.doc_id, coalesce(v.v, 0)::BIGINT AS vocabulary_size FROM ({DOCS_REL}) d
LEFT JOIN (SELECT doc_id, count(*) AS v FROM ({COUNTS_REL}) GROUP BY doc_id) v USING (doc_id)
"""
TEXT_LENGTH_SQL = f"SELECT doc_id, T AS text_length FROM ({DOCS_REL})"
TYPE_TOKEN_RATIO_SQL = f"""
SELECT doc_id, CASE WHEN T > 0 THEN vocabulary_size / T END AS type_token_ratio
FROM ({VOCABULARY_SIZE_SQL}) JOIN ({DOCS_REL}) USING (doc_id)
"""
WORD_ENTROPY_SQL = f"""
SELECT d.doc_id, e.entropy FROM ({DOCS_REL}) d LEFT JOIN (
  SELECT doc_id, 0.0 - sum(prob * log2(prob)) AS entropy FROM ({DISTRIBUTION_REL}) GROUP BY doc_id) e USING (doc_id)
"""
WORD_DISTRIBUTION_SQL = f"SELECT doc_id, token, n, prob FROM ({DISTRIBUTION_REL})"
WORD_PROBABILITY_SQL = f"""
SELECT d.doc_id, CASE WHEN d.T > 0 THEN coalesce(w.n, 0) / d.T END AS prob FROM ({DOCS_REL}) d
LEFT JOIN (SELECT doc_id, n FROM ({COUNTS_REL}) WHERE token = 'the') w USING (doc_id)
"""
COMMA_RATE_SQL = f"""
SELECT d.doc_id, CASE WHEN d.T > 0 THEN coalesce(c.n, 0) / d.T END AS prob_of_comma FROM ({DOCS_REL}) d
LEFT JOIN (SELECT doc_id, count(*) AS n FROM ({PUNCT_TOKENS_REL}) WHERE contains(token, ',') GROUP BY doc_id) c
USING (doc_id)
"""
REMOVE_STOP_WORDS_SQL = f"SELECT doc_id, token, n, prob FROM ({DISTRIBUTION_REL}) WHERE token NOT IN ({STOP_LIST})"
RANK_WORDS_SQL = f"SELECT doc_id, token, n, prob, rank::INTEGER AS rank FROM ({DISTRIBUTION_REL})"
TOP_WORDS_SQL = f"SELECT doc_id, rank::INTEGER AS rank, token, prob FROM ({DISTRIBUTION_REL}) WHERE rank <= 30"


def _top_word(name: str, excluded: str) -> str:
    return f"""
SELECT d.doc_id, w.token AS {name}, w.prob FROM ({DOCS_REL}) d LEFT JOIN (
  SELECT doc_id, token, prob FROM ({DISTRIBUTION_REL}) WHERE token NOT IN ({excluded})
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY rank) = 1) w USING (doc_id)
"""


MCW_REL = _top_word("mcw", "'and', 'the'")
MCWX_REL = _top_word("mcwx", STOP_LIST)
MOST_COMMON_WORD_SQL = MCW_REL
MOST_COMMON_NONSTOP_WORD_SQL = MCWX_REL

SEGMENTS_REL = f"""
SELECT doc_id, pos, coalesce(sum(is_end::INTEGER) OVER (
         PARTITION BY doc_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS sentence_no
FROM (SELECT doc_id, pos, regexp_matches(token, '[.?!]$') AS is_end FROM ({PUNCT_TOKENS_REL}))
"""
SENTENCE_SEGMENTS_SQL = SEGMENTS_REL
LENGTHS_REL = f"SELECT doc_id, sentence_no, count(*)::BIGINT AS length FROM ({SEGMENTS_REL}) GROUP BY ALL"
SENTENCE_LENGTHS_SQL = LENGTHS_REL
SENTENCE_LENGTH_STATS_SQL = f"""
SELECT d.doc_id, s.avg_sentence_len, s.max_sentence_len, s.min_sentence_len FROM ({DOCS_REL}) d LEFT JOIN (
  SELECT doc_id, avg(length) AS avg_sentence_len, max(length) AS max_sentence_len, min(length) AS min_sentence_len
  FROM ({LENGTHS_REL}) GROUP BY doc_id) s USING (doc_id)
"""
LENGTH_DIST_REL = f"""
SELECT doc_id, length, n, n / sum(n) OVER (PARTITION BY doc_id) AS prob,
       row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, length) AS rank
FROM (SELECT doc_id, length, count(*)::BIGINT AS n FROM ({LENGTHS_REL}) GROUP BY ALL)
"""
SENTENCE_LENGTH_DISTRIBUTION_SQL = f"SELECT doc_id, length, n, prob FROM ({LENGTH_DIST_REL})"
MODAL_SENTENCE_SHARE_SQL = f"""
SELECT d.doc_id, m.p AS prob_most_freq_sen FROM ({DOCS_REL}) d
LEFT JOIN (SELECT doc_id, max(prob) AS p FROM ({LENGTH_DIST_REL}) GROUP BY doc_id) m USING (doc_id)
"""
RANK_SENTENCE_LENGTHS_SQL = f"SELECT doc_id, length, prob, rank::INTEGER AS rank FROM ({LENGTH_DIST_REL})"

WORD_OCCURRENCES_SQL = f"SELECT doc_id, pos FROM ({WORD_TOKENS_REL}) WHERE token = 'the'"
COMMA_OCCURRENCES_SQL = f"SELECT doc_id, pos FROM ({PUNCT_TOKENS_REL}) WHERE contains(token, ',')"
MARKER_OCCURRENCES_REL = f"""
SELECT w.doc_id, 'mcw' AS marker, w.token, w.pos FROM ({WORD_TOKENS_REL}) w JOIN ({MCW_REL}) m
  ON w.doc_id = m.doc_id AND w.token = m.mcw
UNION ALL
SELECT w.doc_id, 'mcwx' AS marker, w.token, w.pos FROM ({WORD_TOKENS_REL}) w JOIN ({MCWX_REL}) m
  ON w.doc_id = m.doc_id AND w.token = m.mcwx
"""
MARKER_OCCURRENCES_SQL = MARKER_OCCURRENCES_REL
GAPS_REL = f"""
SELECT doc_id, marker, pos, (pos - lag(pos) OVER (PARTITION BY doc_id, marker ORDER BY pos))::INTEGER AS gap FROM (
  SELECT doc_id, 'comma' AS marker, pos FROM ({PUNCT_TOKENS_REL}) WHERE contains(token, ',')
  UNION ALL SELECT doc_id, 'the', pos FROM ({WORD_TOKENS_REL}) WHERE token = 'the'
  UNION ALL SELECT doc_id, marker, pos FROM ({MARKER_OCCURRENCES_REL}))
QUALIFY gap IS NOT NULL
"""
OCCURRENCE_GAPS_SQL = GAPS_REL


def _gap_stats(marker: str) -> str:
    return f"""
SELECT d.doc_id, g.a AS avg_dist_consec_{marker}, g.lo::BIGINT AS min_dist_consec_{marker},
       g.hi::BIGINT AS max_dist_consec_{marker}
FROM ({DOCS_REL}) d LEFT JOIN (
  SELECT doc_id, avg(gap) AS a, min(gap) AS lo, max(gap) AS hi FROM ({GAPS_REL}) WHERE marker = '{marker}'
  GROUP BY doc_id) g USING (doc_id)
"""


COMMA_GAP_STATS_SQL = _gap_stats("comma")
MCW_GAP_STATS_SQL = _gap_stats("mcw")
MCWX_GAP_STATS_SQL = _gap_stats("mcwx")
WORD_GAP_STATS_SQL = _gap_stats("the")

FEATURES_REL = f"""
SELECT d.doc_id, mcw.mcw, mcwx.mcwx,
  v.vocabulary_size, d.T AS text_length, r.type_token_ratio AS v_t, e.entropy,
  s.avg_sentence_len, s.max_sentence_len, s.min_sentence_len, m.prob_most_freq_sen,
  mcw.prob AS prob_of_the_most_common_word, mcwx.prob AS prob_of_the_most_common_word_x,
  p.prob AS prob_of_the, c.prob_of_comma,
  g1.avg_dist_consec_comma, g1.min_dist_consec_comma, g1.max_dist_consec_comma,
  g2.avg_dist_consec_mcw, g2.min_dist_consec_mcw, g2.max_dist_consec_mcw,
  g3.avg_dist_consec_mcwx, g3.min_dist_consec_mcwx, g3.max_dist_consec_mcwx,
  g4.avg_dist_consec_the, g4.min_dist_consec_the, g4.max_dist_consec_the,
  coalesce(ld.l, []::STRUCT(length BIGINT, prob DOUBLE)[]) AS prob_distr_freq_sen,
  coalesce(tw.l, []::STRUCT(word VARCHAR, prob DOUBLE)[]) AS prob_distr_of_30
FROM ({DOCS_REL}) d
JOIN ({VOCABULARY_SIZE_SQL}) v USING (doc_id)
JOIN ({TYPE_TOKEN_RATIO_SQL}) r USING (doc_id)
JOIN ({WORD_ENTROPY_SQL}) e USING (doc_id)
JOIN ({SENTENCE_LENGTH_STATS_SQL}) s USING (doc_id)
JOIN ({MODAL_SENTENCE_SHARE_SQL}) m USING (doc_id)
JOIN ({MCW_REL}) mcw USING (doc_id)
JOIN ({MCWX_REL}) mcwx USING (doc_id)
JOIN ({WORD_PROBABILITY_SQL}) p USING (doc_id)
JOIN ({COMMA_RATE_SQL}) c USING (doc_id)
JOIN ({COMMA_GAP_STATS_SQL}) g1 USING (doc_id)
JOIN ({MCW_GAP_STATS_SQL}) g2 USING (doc_id)
JOIN ({MCWX_GAP_STATS_SQL}) g3 USING (doc_id)
JOIN ({WORD_GAP_STATS_SQL}) g4 USING (doc_id)
LEFT JOIN (SELECT doc_id, list({{'length': length, 'prob': prob}} ORDER BY rank) AS l
           FROM ({LENGTH_DIST_REL}) GROUP BY doc_id) ld USING (doc_id)
LEFT JOIN (SELECT doc_id, list({{'word': token, 'prob': prob}} ORDER BY rank) AS l
           FROM ({DISTRIBUTION_REL}) WHERE rank <= 30 GROUP BY doc_id) tw USING (doc_id)
"""
EXTRACT_FEATURES_SQL = FEATURES_REL
