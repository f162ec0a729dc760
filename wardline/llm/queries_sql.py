"""DuckDB reference queries for the results of ``wardline.llm.queries`` that can be expressed in SQL."""

from __future__ import annotations

DOCUMENT_SIZES = "SELECT doc_id, CAST(strlen(coalesce(text, '')) + 8 AS BIGINT) AS size FROM documents"

_WITH_WINDOWS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ')
               OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed QUALIFY place + 5 <= n OR place = 0)"""

SHINGLE_COUNTS = f"""{_WITH_WINDOWS}
SELECT doc_id,
       count(DISTINCT translate(five, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS n_shingles
FROM split LEFT JOIN windows USING (doc_id) GROUP BY doc_id"""

TEXT_STATISTICS = rf"""{_WITH_WINDOWS},
repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(5) AS steps(step) GROUP BY doc_id),
lined AS (SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
          FROM split)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)"""
