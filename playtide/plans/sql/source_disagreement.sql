SELECT place_id, count(*) AS polls, count(*) FILTER (catalog_players > playing) AS catalog_higher,
       avg(gap) AS mean_gap, max(gap) AS max_gap,
       first(run_ts ORDER BY gap DESC, run_ts) AS worst_run_ts
FROM (SELECT *, abs(catalog_players - playing) * 100 / playing AS gap FROM {{reconcile_players}})
WHERE catalog_players > 0 AND playing > 0
GROUP BY place_id
