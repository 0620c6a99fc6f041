SELECT category, place_id,
       row_number() OVER (PARTITION BY category, place_id ORDER BY ts)::INT AS pos, ts,
       replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS ts_text,
       player_count AS players
FROM (
    SELECT * FROM {{samples}}
    QUALIFY row_number() OVER (PARTITION BY category, place_id ORDER BY ts DESC) <= 60
)
