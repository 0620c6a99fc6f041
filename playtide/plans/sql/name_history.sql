WITH named AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER (
               PARTITION BY category, place_id ORDER BY ts) AS is_new
    FROM {{samples}}
    WHERE visits IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY category, place_id ORDER BY ts) AS version
    FROM named
)
SELECT category, place_id, version, name, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY category, place_id ORDER BY version) AS valid_to,
       count(*) AS samples
FROM numbered
GROUP BY category, place_id, version, name
