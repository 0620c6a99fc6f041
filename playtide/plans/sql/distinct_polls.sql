-- Each poll once, with the reason it is unreadable or else its object of games.
SELECT run_ts, feed_id, failure,
       CASE WHEN failure IS NOT NULL THEN '{}'::JSON
            WHEN json_type(body, '$.games') = 'OBJECT' THEN json_extract(body, '$.games')
            ELSE '{}'::JSON END AS games
FROM (
    SELECT DISTINCT make_timestamp(epoch_us(run_ts)) AS run_ts, feed_id,
           CASE WHEN json_valid(body) THEN body END AS body,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
                WHEN json_type(body) <> 'OBJECT' THEN 'bad_json' END AS failure
    FROM catalog_polls
)
