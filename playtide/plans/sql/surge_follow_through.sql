-- Growth rounds to more than 50.0 from exactly 50.05% on.
SELECT alert.category, days_later, count(*) AS alerts, count(later.players) AS followed,
       count(*) FILTER (later.players * 10000 >= old_players * 15005) AS held,
       count(*) FILTER (later.players <= old_players) AS faded
FROM (SELECT *, unnest([1, 3, 7]) AS days_later FROM {{surge_alerts}}) AS alert
LEFT JOIN {{daily_closes}} AS later
       ON later.category = alert.category AND later.place_id = alert.place_id
      AND later.day = alert.day + days_later
GROUP BY alert.category, days_later
