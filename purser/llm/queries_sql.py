"""DuckDB SQL equivalents of the ``queries`` with fully specified results, run over views named after the input tables."""

import string

from purser.llm.quality_rules import STOP_WORDS

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN_SQL = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

QUALITY_RULE_VERDICTS = rf"""
WITH cut AS (
  SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words,
         [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
  FROM documents
),
twins AS (
  SELECT doc_id, start FROM (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM cut
  ) QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
repeats AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM twins, range(3) steps(step) GROUP BY doc_id),
counts AS (
  SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
         len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
         len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words, lines,
         len([w FOR w IN words IF lower(w) IN string_split('{" ".join(STOP_WORDS.values())}', ' ')]) AS n_stop_words
  FROM cut LEFT JOIN repeats USING (doc_id)
),
judged AS (
  SELECT * EXCLUDE (lines, n_stop_words), concat_ws(',',
    if(n_words < 50, 'n_words', NULL),
    if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'mean_word_length', NULL),
    if(10 * n_symbols > n_words, 'symbols_per_word', NULL),
    if(n_words = 0 OR 20 * n_stop_words < n_words, 'stop_word_share', NULL),
    if(2 * n_repeat_words > n_words, 'repeated_word_share', NULL),
    if(2 * n_dup_lines > len(lines), 'duplicate_line_share', NULL),
    if(10 * len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]')]) > 9 * len(lines),
       'bullet_line_share', NULL),
    if(10 * len([l FOR l IN lines IF l LIKE '%...' OR l LIKE '%…']) > 3 * len(lines), 'ellipsis_line_share', NULL)
  ) AS failed_rules FROM counts
)
SELECT * EXCLUDE (failed_rules), n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE cut AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents),
shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
  FROM cut WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM cut LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlapping AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
  SELECT one, other FROM overlapping JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * n_shared >= 85 * (a.n_shingles + b.n_shingles - n_shared)
),
reach AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

BENCHMARK_OVERLAP = f"""
WITH cut AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN_SQL}) AS words FROM documents),
phrases AS MATERIALIZED (
  SELECT DISTINCT coalesce(item_id::VARCHAR, '') AS item, least(len(words), 10) AS width,
         unnest([words[i : i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
  FROM (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN_SQL}) AS words FROM benchmark)
  WHERE len(words) > 0
),
windows AS (
  SELECT doc_id, unnest(range(len(words))) AS start,
         unnest([words[i + 1 : i + width] FOR i IN range(len(words))]) AS phrase
  FROM cut, (SELECT DISTINCT width FROM phrases)
),
hits AS (
  SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item)) AS items
  FROM (SELECT doc_id, item, start + unnest(range(width)) AS word_no FROM windows JOIN phrases USING (phrase))
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items NOTNULL AS contaminated
FROM cut LEFT JOIN hits USING (doc_id)"""
