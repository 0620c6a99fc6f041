-- The history as written, with its UTC day and week.
SELECT *, ts::DATE AS day, date_trunc('week', ts)::DATE AS week_start
FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM game_snapshots)
