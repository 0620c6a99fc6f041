WITH answers AS (
    SELECT make_timestamp(epoch_us(run_ts)) AS run_ts, place_id, attempt,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.universeId') END AS id
    FROM universe_lookups
    WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY run_ts, place_id ORDER BY attempt) = 1
)
SELECT run_ts, place_id, try_cast(id AS BIGINT) AS universe_id, attempt
FROM answers
WHERE json_type(id) IN ('BIGINT', 'UBIGINT') AND universe_id <> 0
