WITH timed AS (
    SELECT *,
           epoch_ms(date_trunc('millisecond', record_ts)) AS record_ms,
           epoch_ms(date_trunc('millisecond', arrival_ts)) AS arrival_ms
    FROM input_records
)
SELECT partition_no,
       CAST(floor(arrival_ms / 60000) AS BIGINT) * 60000 AS minute_ms,
       count(*) AS records,
       count(*) FILTER (arrival_ms - record_ms > 60000) AS overdue,
       count(*) FILTER (arrival_ms < record_ms) AS future_dated,
       max(arrival_ms - record_ms) AS max_lag_ms,
       avg(greatest(60000 - (arrival_ms - record_ms), 1)) AS mean_remaining_ms
FROM timed
GROUP BY ALL
