"""Reference DuckDB SQL for two of the queries, run against a view named ``documents``."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW preferred AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

REPEATED_PASSAGE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word,
           is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS again
    FROM windows
), judged AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
