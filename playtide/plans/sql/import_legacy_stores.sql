WITH timed AS (
    SELECT DISTINCT category, row_id, place_id,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}'
                                           || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                THEN make_timestamp(epoch_us(try_cast(ts AS TIMESTAMPTZ))) END AS ts,
           player_count
    FROM legacy_snapshots
)
SELECT *,
       CASE WHEN ts IS NULL THEN 'bad_ts'
            WHEN (category, place_id, ts) IN (SELECT (category, place_id, ts) FROM {{stored_rows}})
                THEN 'already_stored'
            WHEN row_id > min(row_id) OVER (PARTITION BY category, place_id, ts) THEN 'repeat'
            ELSE 'imported' END AS outcome
FROM timed
