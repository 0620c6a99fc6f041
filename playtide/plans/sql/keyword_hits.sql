-- Every catalog entry beside every rule, with the keywords that its name contains.
SELECT entry.*, category, players >= coalesce(min_players, 5000) AS is_popular,
       [keyword FOR keyword IN keywords IF contains(lower(name), keyword)] AS hits
FROM {{scan_catalog}} AS entry, category_rules
