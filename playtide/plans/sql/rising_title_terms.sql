WITH seen AS {{samples}},
used AS (
    SELECT week_start, term, count(DISTINCT place_id) AS games
    FROM (SELECT *, unnest(regexp_extract_all(lower(name), '\p{L}+')) AS term FROM seen)
    GROUP BY ALL
)
SELECT used.*, coalesce(earlier.games, 0) AS previous_games, used.games - previous_games AS gain,
       row_number() OVER (PARTITION BY used.week_start ORDER BY gain DESC, used.term)::INT AS rank
FROM used
LEFT JOIN used AS earlier ON earlier.term = used.term AND earlier.week_start = used.week_start - 7
WHERE gain > 0 AND used.week_start - 7 IN (SELECT week_start FROM seen)
QUALIFY rank <= 20
