"""Reference DuckDB SQL for selected jobs, written against a view named ``documents``.

The queries share no logic with the operators, and the tests compare the results of both.
Document ids are assumed to be unique.
"""

COMMON_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, number, line,
           translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM documents,
         unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY AS split(line, number)
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(keeper = doc_id, true) AS stays FROM lines LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

HOST_QUALITY_CHECK_SQL = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[n:n + 7], ' ') FOR n IN range(1, len(words) - 6)]) AS text
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, text) > 1), range(8) AS _(step)
    GROUP BY doc_id
),
counted AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (doc_id)
),
checked AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           concat_ws(',',
               IF(n_words < 20, 'too_short', NULL),
               IF(100 * n_repeat_words > 30 * n_words, 'repetitive', NULL),
               IF(4 * n_symbols > n_words, 'symbol_heavy', NULL),
               IF(word_chars < 2 * n_words OR word_chars > 20 * n_words, 'odd_word_length', NULL),
               IF(2 * n_dup_lines > n_lines, 'repeated_lines', NULL)) AS failed_rules
    FROM counted
),
hosts AS (
    SELECT source, count(*) AS n, count_if(failed_rules <> '') AS failures,
           sum(count_if(failed_rules <> '')) OVER () / sum(count(*)) OVER () AS mean
    FROM checked WHERE source IS NOT NULL GROUP BY source
),
prior AS (
    SELECT (sum(n * (failures / n - mean) ** 2 / (mean * (1 - mean))) - (count(*) - 1))
               / (sum(n) - sum(n * n) / sum(n) - (count(*) - 1)) AS correlation,
           count(*) > 1 AND sum(n) > count(*) AND min(mean) NOT IN (0, 1) AS is_measured,
           IF(is_measured, 1 / least(greatest(correlation, 1 / 1001), 1 / 2) - 1, 2) AS weight,
           IF(is_measured, min(mean), 0.5) AS centre
    FROM hosts
),
rates AS (
    SELECT source, (failures + weight * centre) / (n + weight) AS host_failure_rate
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failed_rules = '' AND coalesce(host_failure_rate, 0) <= 0.5 AS kept, failed_rules,
       host_failure_rate, coalesce(host_failure_rate, 0) > 0.5 AS host_rejected
FROM checked LEFT JOIN rates USING (source)
"""
