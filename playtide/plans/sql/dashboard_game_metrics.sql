SELECT category, place_id, universe_id, name, players, nullif(visits, 0) AS visits, favorites,
       growth_24h, growth_7d, acceleration, avg_growth_7d, peak_players, peak_ts, pct_from_peak,
       days_tracked, player_visit_ratio, 'https://games.example/play/' || place_id AS url
FROM {{metrics_backfill}} JOIN {{samples}} USING (category, place_id, ts)
QUALIFY ts = max(ts) OVER (PARTITION BY category, place_id)
