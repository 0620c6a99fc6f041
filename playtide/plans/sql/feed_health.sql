WITH tries AS (
    SELECT 'catalog' AS source, run_ts, 0 AS id, 1 AS attempt, http_status FROM catalog_polls
    UNION SELECT 'lookup', run_ts, place_id, attempt, http_status FROM universe_lookups
    UNION SELECT 'details', run_ts, batch_no, attempt, http_status FROM detail_batches
), judged AS (
    SELECT *, min(attempt) FILTER (http_status < 400) OVER (
               PARTITION BY source, run_ts, id) AS first_success
    FROM tries
)
SELECT source, date_trunc('hour', make_timestamp(epoch_us(run_ts))) AS hour_start,
       count(DISTINCT (run_ts, id)) AS calls,
       count(*) AS attempts,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(DISTINCT (run_ts, id)) FILTER (attempt < first_success) AS recovered,
       count(DISTINCT (run_ts, id)) FILTER (first_success IS NULL) AS gave_up,
       (calls - gave_up) / calls AS success_rate
FROM judged
GROUP BY source, hour_start
