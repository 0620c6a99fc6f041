WITH seen AS {{samples}}
SELECT new.category, new.place_id, new.day, new.ts, new.name, new.player_count AS players,
       old.ts AS old_ts, old.player_count AS old_players,
       sign(players - old_players)
           * ((abs(players - old_players) * 2000 + old_players) // nullif(2 * old_players, 0)) / 10
           AS growth
FROM seen AS new
ASOF JOIN seen AS old
  ON old.category = new.category AND old.place_id = new.place_id
 AND (new.day - 1)::TIMESTAMP <= old.ts
WHERE old.ts < new.ts AND old_players > 500 AND growth > 50
QUALIFY row_number() OVER (PARTITION BY new.category, new.place_id, new.day ORDER BY new.ts) = 1
