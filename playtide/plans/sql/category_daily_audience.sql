WITH shares AS (
    SELECT category, day, count(*) AS closes, max(players) AS audience,
           audience / sum(audience) OVER (PARTITION BY category, day) AS share
    FROM {{daily_closes}}
    GROUP BY category, day, coalesce('universe ' || universe_id, 'place ' || place_id)
)
SELECT category, day, sum(closes)::BIGINT AS places, count(*) AS audiences,
       sum(audience)::BIGINT AS players, max(share) AS top_share, sum(share ** 2) AS concentration,
       CASE WHEN lag(day) OVER days = day - 1 THEN lag(players) OVER days END AS previous_players
FROM shares
GROUP BY category, day
WINDOW days AS (PARTITION BY category ORDER BY day)
