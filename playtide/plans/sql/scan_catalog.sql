SELECT run_ts, feed_id, try_cast(entry_key AS BIGINT) AS place_id, entry ->> 0 AS name,
       try_cast(entry ->> 1 AS BIGINT) AS players, source_pos
FROM {{catalog_members}}
WHERE reason IS NULL
