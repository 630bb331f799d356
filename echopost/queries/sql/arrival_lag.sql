WITH timed AS (
    SELECT *,
           epoch_ms(date_trunc('millisecond', record_ts)) AS record_ms,
           epoch_ms(date_trunc('millisecond', arrival_ts)) AS arrival_ms
    FROM input_records
)
SELECT record_id,
       arrival_ms - record_ms AS lag_ms,
       lag_ms > 60000 AS overdue,
       greatest(record_ms + 60000, arrival_ms + 1) AS release_ms,
       release_ms - arrival_ms AS remaining_ms,
       CAST(trunc((60000 - remaining_ms) / 1000) AS BIGINT) AS reported_lag_s,
       remaining_ms // 1000 AS hold_s
FROM timed
