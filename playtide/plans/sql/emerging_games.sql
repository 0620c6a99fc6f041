WITH seen AS {{samples}}
SELECT high.category, high.place_id, high.name, low.ts AS low_ts, low.player_count AS low_players,
       high.ts, high.player_count AS players, (epoch_us(high.ts) - epoch_us(low.ts)) / 36e8 AS hours
FROM seen AS high
ASOF JOIN (SELECT * FROM seen WHERE player_count BETWEEN 1 AND 4999) AS low
  ON low.category = high.category AND low.place_id = high.place_id AND high.ts > low.ts
WHERE players > 10000 AND hours <= 120
QUALIFY row_number() OVER (PARTITION BY high.category, high.place_id ORDER BY high.ts) = 1
