-- Every member of every poll's games, with the reason it is malformed, if it is.
SELECT *,
       CASE WHEN NOT regexp_full_match(entry_key, '[0-9]{1,18}') THEN 'bad_key'
            WHEN json_type(entry) IS DISTINCT FROM 'ARRAY' THEN 'not_array'
            WHEN json_array_length(entry) < 2 THEN 'too_short'
            WHEN json_type(entry, '$[0]') <> 'VARCHAR' THEN 'bad_name'
            WHEN json_type(entry, '$[1]') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_count'
       END AS reason
FROM (
    SELECT run_ts, feed_id, unnest(json_keys(games)) AS entry_key,
           unnest(json_extract(games, '$.*')) AS entry,
           unnest(range(len(json_keys(games)))) AS source_pos
    FROM {{distinct_polls}}
)
