"""Reference SQL shared by the analyses' own checks (DuckDB dialect over the raw tables).

The analyses themselves run on Spark; these fragments state the same results as plain
SQL over views named after the tables, and the test suite compares the two.
"""

from textlens.config import ABSOLUTIST_WORDS, TOKEN_PATTERN

_PATTERN = TOKEN_PATTERN.replace("'", "''")
_ABS = ", ".join(f"'{w}'" for w in ABSOLUTIST_WORDS)

# Distinct questions, stop words, raw question tokens and both cleaned-token profiles.
QUESTION_TOKEN_CTES = f"""
questions AS (
  SELECT DISTINCT questionID, questionTitle, questionText, topic FROM counsel_answers),
stop AS (SELECT DISTINCT word FROM stop_lexicon),
raw_tokens AS (
  SELECT questionID, topic,
         unnest(regexp_extract_all(lower(questionText), '{_PATTERN}')) AS word
  FROM questions),
kept AS (
  SELECT questionID, topic, word FROM raw_tokens
  WHERE word NOT IN (SELECT word FROM stop) AND regexp_matches(word, '[a-z]')),
clean AS (
  SELECT questionID, topic,
         CASE word WHEN 'depressed' THEN 'depression'
                   WHEN 'relationships' THEN 'relationship' ELSE word END AS word
  FROM kept WHERE word NOT IN ('feel', 'feeling', 'feelings', 'i''m', 'time')),
selected AS (
  SELECT questionID, topic,
         CASE word WHEN 'depressed' THEN 'depression'
                   WHEN 'relationships' THEN 'relationship' ELSE word END AS word
  FROM kept
  WHERE topic IN ('depression', 'relationships', 'intimacy', 'anxiety') AND word <> 'i''m')
"""

# Cleaned answer tokens of every answer row.
ANSWER_TOKEN_CTES = f"""
stop AS (SELECT DISTINCT word FROM stop_lexicon),
answer_rows AS (
  SELECT row_number() OVER () AS row_id, questionID, topic, answerText FROM counsel_answers),
answer_raw AS (
  SELECT row_id, questionID, topic,
         unnest(regexp_extract_all(lower(answerText), '{_PATTERN}')) AS word
  FROM answer_rows),
answer_clean AS (
  SELECT row_id, questionID, topic, word FROM answer_raw
  WHERE word NOT IN (SELECT word FROM stop) AND regexp_matches(word, '[a-z]'))
"""

ABSOLUTIST_LIST = _ABS

# The token pattern as a SQL string literal body.
TOKEN_PATTERN_SQL = _PATTERN
