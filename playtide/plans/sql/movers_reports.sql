-- The daily and the weekly message of every rule.
WITH titles AS (
    SELECT category, period_hours, '*' || label || ' — Top movers (' || span || ')*' AS title
    FROM category_rules,
         (VALUES (24, 'últimas 24h'), (168, 'últimos 7 días')) AS spans (period_hours, span)
), bodies AS (
    SELECT category, period_hours,
           string_agg(
               printf('%s *%s*%c   `%6s` jugadores (%+.1f%%)', band,
                      replace(replace(name, '*', ''), '_', ' ')[:40], 10,
                      format('{:,}', players), growth),
               chr(10) ORDER BY rank) AS body
    FROM {{period_movers}}
    WHERE rank <= 10
    GROUP BY category, period_hours
)
SELECT category, TIMESTAMP '2026-04-25 17:30:00' AS as_of, period_hours, 'chat-demo' AS chat_id,
       CASE WHEN body IS NULL THEN '' ELSE '🎮 ' END || title || repeat(chr(10), 2)
           || coalesce(body, 'Sin datos suficientes todavía. Necesitas al menos 2 snapshots.')
           AS text,
       'Markdown' AS parse_mode, true AS disable_web_page_preview
FROM titles LEFT JOIN bodies USING (category, period_hours)
