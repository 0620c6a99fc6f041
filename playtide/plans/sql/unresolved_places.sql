WITH asked AS (
    SELECT make_timestamp(epoch_us(run_ts)) AS run_ts, place_id,
           count(DISTINCT attempt) AS tries, bool_or(http_status < 400) AS answered
    FROM universe_lookups
    GROUP BY ALL
)
SELECT run_ts, category, place_id, name, players,
       CASE WHEN tries IS NULL THEN 'not_asked'
            WHEN answered THEN 'no_universe' ELSE 'no_answer' END AS reason,
       coalesce(tries, 0) AS attempts
FROM {{top_candidates}}
ANTI JOIN {{scan_id_map}} USING (run_ts, place_id)
LEFT JOIN asked USING (run_ts, place_id)
