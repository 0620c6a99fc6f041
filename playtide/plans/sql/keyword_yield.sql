SELECT listed.category, keyword, count(place_id) AS entries, count(DISTINCT place_id) AS places,
       count(*) FILTER (list_unique(hits) = 1) AS sole_entries, max(players) AS max_players
FROM (SELECT DISTINCT category, unnest(keywords) AS keyword FROM category_rules) AS listed
LEFT JOIN {{keyword_hits}} AS found
       ON found.category = listed.category AND is_popular AND list_contains(hits, keyword)
WHERE keyword IS NOT NULL
GROUP BY listed.category, keyword
