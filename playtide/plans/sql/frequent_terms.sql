SELECT term, count(*) AS entries,
       EXISTS (SELECT 1 FROM category_rules WHERE list_contains(keywords, term)) AS is_keyword
FROM (
    SELECT unnest(list_distinct(regexp_extract_all(lower(name), '\p{L}+'))) AS term
    FROM {{scan_catalog}}
)
GROUP BY term
QUALIFY count(*) >= 0.0045 * sum(count(*)) OVER ()
