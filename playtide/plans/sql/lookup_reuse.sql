WITH answers AS {{scan_id_map}},
calls AS (
    SELECT DISTINCT make_timestamp(epoch_us(run_ts)) AS run_ts, place_id FROM universe_lookups
)
SELECT calls.run_ts::DATE AS day, count(*) AS lookups, count(mapped.universe_id) AS reusable,
       count(*) FILTER (mapped.universe_id <> own.universe_id) AS outdated,
       count(mapped.universe_id) FILTER (own.universe_id IS NULL) AS rescued
FROM calls
ASOF LEFT JOIN answers AS mapped
  ON mapped.place_id = calls.place_id AND date_trunc('day', calls.run_ts) > mapped.run_ts
LEFT JOIN answers AS own ON own.place_id = calls.place_id AND own.run_ts = calls.run_ts
GROUP BY day
