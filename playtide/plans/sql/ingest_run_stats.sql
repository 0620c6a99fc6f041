SELECT poll.run_ts, rule.category, failure IS NOT NULL AS failed,
       len(json_keys(any_value(games))) AS catalog_rows,
       count(place_id) AS candidates,
       count(universe_id) AS resolved,
       count(place_id) - count(universe_id) AS unresolved,
       count(*) FILTER (playing > 0) AS enriched,
       count(*) FILTER (coalesce(playing, 0) <= 0 AND players > 0) AS fallback,
       count(*) FILTER (coalesce(playing, 0) <= 0 AND players <= 0) AS skipped,
       count(*) FILTER (playing > 0 OR players > 0) AS saved
FROM {{distinct_polls}} AS poll
JOIN category_rules AS rule ON true
LEFT JOIN {{enriched_candidates}} AS found
       ON found.run_ts = poll.run_ts AND found.category = rule.category
GROUP BY poll.run_ts, rule.category, failure
