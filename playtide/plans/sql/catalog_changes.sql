WITH entries AS {{scan_catalog}},
steps AS (
    SELECT feed_id, run_ts,
           lag(run_ts) OVER (PARTITION BY feed_id ORDER BY run_ts) AS previous_run_ts
    FROM (SELECT DISTINCT feed_id, run_ts FROM entries)
    QUALIFY previous_run_ts IS NOT NULL
), earlier AS (
    SELECT steps.*, place_id, name AS old_name
    FROM steps JOIN entries ON entries.run_ts = steps.previous_run_ts
), later AS (
    SELECT steps.*, place_id, name AS new_name
    FROM steps JOIN entries ON entries.run_ts = steps.run_ts
)
SELECT feed_id, run_ts, previous_run_ts, place_id,
       CASE WHEN old_name IS NULL THEN 'appeared'
            WHEN new_name IS NULL THEN 'vanished' ELSE 'renamed' END AS change,
       old_name, new_name
FROM earlier FULL JOIN later USING (feed_id, run_ts, previous_run_ts, place_id)
WHERE old_name IS DISTINCT FROM new_name
