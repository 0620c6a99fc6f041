WITH measured AS (
    SELECT category, player_count AS x, unnest(['visits', 'favorites']) AS measure,
           unnest([visits, favorites]) AS y
    FROM {{samples}}
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY category, measure, y IS NULL ORDER BY x)
               + (count(*) OVER (PARTITION BY category, measure, y IS NULL, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY category, measure, y IS NULL ORDER BY y)
               + (count(*) OVER (PARTITION BY category, measure, y) - 1) / 2 AS y_rank
    FROM measured
)
SELECT category, measure, count(y) AS pairs,
       nullif(corr(x, y), 'nan'::DOUBLE) AS pearson,
       nullif(corr(x_rank, y_rank) FILTER (y IS NOT NULL), 'nan'::DOUBLE) AS spearman
FROM ranked
GROUP BY category, measure
