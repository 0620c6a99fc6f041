WITH answers AS (
    SELECT make_timestamp(epoch_us(run_ts)) AS run_ts, batch_no,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.data[*]') END AS data
    FROM detail_batches
    WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY run_ts, batch_no ORDER BY attempt) = 1
), received AS (
    SELECT run_ts, batch_no, unnest(data) AS record, generate_subscripts(data, 1) AS position
    FROM answers
), last_received AS (
    SELECT run_ts, try_cast(record ->> 'id' AS BIGINT) AS universe_id, count(*) AS records,
           last(record ORDER BY batch_no, position) AS kept, max(batch_no) AS batch_no
    FROM received
    GROUP BY run_ts, universe_id
)
SELECT run_ts, universe_id, kept ->> 'name' AS name,
       try_cast(kept ->> 'playing' AS BIGINT) AS playing,
       try_cast(kept ->> 'visits' AS BIGINT) AS visits,
       try_cast(kept ->> 'favoritedCount' AS BIGINT) AS favorites, batch_no, records
FROM last_received
WHERE universe_id IS NOT NULL
