WITH candidates AS {{top_candidates}},
listed AS (
    SELECT run_ts, feed_id, try_cast(entry_key AS BIGINT) AS place_id, reason AS fault
    FROM {{catalog_members}} WHERE reason IS DISTINCT FROM 'bad_key'
), steps AS (
    SELECT feed_id, run_ts, lead(run_ts) OVER (PARTITION BY feed_id ORDER BY run_ts) AS next_ts
    FROM (SELECT DISTINCT feed_id, run_ts FROM listed)
), expected AS (
    SELECT feed_id, next_ts AS run_ts, category, place_id, players AS old_players
    FROM candidates JOIN steps USING (run_ts)
    WHERE next_ts IS NOT NULL
)
SELECT expected.feed_id, run_ts, category, place_id, name, old_players, players,
       CASE WHEN fault IS NOT NULL THEN 'malformed_entry'
            WHEN name IS NULL THEN 'not_listed' WHEN len(hits) = 0 THEN 'no_keyword'
            WHEN is_popular THEN 'over_cap' ELSE 'below_threshold' END AS reason
FROM expected
ANTI JOIN candidates USING (run_ts, category, place_id)
LEFT JOIN {{keyword_hits}} USING (run_ts, category, place_id)
LEFT JOIN listed USING (run_ts, place_id)
