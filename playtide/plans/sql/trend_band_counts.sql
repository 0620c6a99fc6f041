SELECT category, period_hours, band, count(*) AS games, sum(players)::BIGINT AS total_players,
       count(*) / sum(count(*)) OVER (PARTITION BY category, period_hours) AS share
FROM {{period_movers}}
GROUP BY category, period_hours, band
