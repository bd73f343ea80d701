"""Reference DuckDB queries that define the expected output of selected corpus jobs."""

from sparkfit.llm.quality_rules import INSULTS

WORDS_LEFT_AFTER_SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats FROM runs
), covered AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), degrees AS (
    SELECT doc_id, count(other) AS n_links FROM sizes LEFT JOIN links ON one = doc_id
    GROUP BY doc_id
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id, n_links
FROM sizes JOIN reached USING (doc_id) JOIN degrees USING (doc_id)
GROUP BY ALL
"""

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, string_split(body, chr(10)) AS lines,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT *, word = lag(word) OVER (PARTITION BY doc_id ORDER BY place) AS stutters,
        CASE WHEN count(*) OVER ahead = 8 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), judged AS (
    SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS twice FROM runs
), covered AS (
    SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS repeated
    FROM judged
), by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(word) FILTER (repeated) AS n_repeat_words,
        count(word) FILTER (stutters) AS n_stutters,
        count(word) FILTER (lower(rtrim(word, '.,;:!?')) IN {tuple(INSULTS)}) AS n_insults
    FROM split LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
), by_line AS (
    SELECT doc_id, count(line) FILTER (worded) - count(DISTINCT line) FILTER (worded) AS n_dup_lines
    FROM (
        SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS worded
        FROM (SELECT doc_id, unnest(lines) AS line FROM split)
    )
    GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 10 * n_words
        AND 100 * len(regexp_extract_all(body, '\p{{Lu}}')) <= 40 * word_chars
        AND 100 * len(regexp_extract_all(body, '[0-9]')) <= 40 * word_chars
        AND 100 * n_stutters <= 30 * n_words
        AND 2 * n_dup_lines <= len(lines)
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept,
    n_insults >= 2 AS toxic
FROM split JOIN by_word USING (doc_id) JOIN by_line USING (doc_id)
"""
