WITH seen AS {{samples}},
names AS (
    SELECT place_id, first(name ORDER BY ts DESC, snapshot_id) AS name FROM seen GROUP BY place_id
), fitting AS (
    SELECT place_id, category, true AS fits
    FROM names, category_rules
    WHERE len([keyword FOR keyword IN keywords IF contains(lower(name), keyword)]) > 0
), stored AS (
    SELECT place_id, category, count(*) AS held FROM seen GROUP BY ALL
)
SELECT place_id, category, name,
       CASE WHEN fits AND held > 0 THEN 'kept' WHEN fits THEN 'gained' ELSE 'lost' END AS verdict,
       coalesce(held, 0) AS samples
FROM (SELECT * FROM fitting FULL JOIN stored USING (place_id, category)) JOIN names USING (place_id)
