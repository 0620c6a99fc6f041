WITH newest AS (
    SELECT place_id, max(run_ts) AS run_ts, arg_max(name, run_ts) AS name,
           arg_max(players, run_ts) AS players, count(*) AS polls, max(players) AS peak_players
    FROM {{scan_catalog}}
    GROUP BY place_id
)
SELECT *, row_number() OVER (ORDER BY players DESC, place_id) AS rank
FROM newest
ANTI JOIN (SELECT unnest(keywords) AS keyword FROM category_rules) ON contains(lower(name), keyword)
WHERE players >= 5000
