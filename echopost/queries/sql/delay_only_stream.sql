WITH timed AS (
    SELECT *,
           epoch_ms(date_trunc('millisecond', record_ts)) AS record_ms,
           epoch_ms(date_trunc('millisecond', arrival_ts)) AS arrival_ms
    FROM input_records
)
SELECT record_id, record_key, record_value,
       CAST(coalesce(len(headers), 0) AS INTEGER) AS header_count,
       greatest(record_ms + 60000, arrival_ms + 1) AS release_ms,
       arrival_ms - record_ms > 60000 AS overdue
FROM timed
