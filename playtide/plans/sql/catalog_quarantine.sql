SELECT run_ts, feed_id, source_pos, entry_key, reason
FROM {{catalog_members}} WHERE reason IS NOT NULL
UNION ALL
SELECT run_ts, feed_id, -1, NULL, failure
FROM {{distinct_polls}} WHERE failure IS NOT NULL
