WITH trials AS (
    SELECT category, unnest([100, 670, 2670, 5000, 10000])::BIGINT AS threshold FROM category_rules
), matches AS (
    SELECT category, threshold, place_id,
           row_number() OVER (PARTITION BY category, threshold, run_ts) AS position
    FROM trials JOIN {{keyword_hits}} USING (category)
    WHERE len(hits) > 0 AND players >= threshold
)
SELECT category, threshold, count(place_id) AS matched, count(DISTINCT place_id) AS places,
       count(*) FILTER (position <= 200) AS kept, count(*) FILTER (position = 201) AS capped_polls
FROM trials LEFT JOIN matches USING (category, threshold)
GROUP BY category, threshold
