WITH timed AS (
    SELECT *,
           epoch_ms(date_trunc('millisecond', record_ts)) AS record_ms,
           epoch_ms(date_trunc('millisecond', arrival_ts)) AS arrival_ms
    FROM input_records
), numbered AS (
    SELECT *, arrival_ms - record_ms AS lag_ms,
           row_number() OVER (PARTITION BY partition_no ORDER BY log_offset, record_id) AS place
    FROM timed
), overdue AS (
    SELECT *, place - row_number() OVER (PARTITION BY partition_no ORDER BY place) AS episode
    FROM numbered
    WHERE lag_ms > 60000
)
SELECT partition_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS records,
       min(arrival_ms) AS start_ms, max(arrival_ms) AS end_ms, max(lag_ms) AS max_lag_ms
FROM overdue
GROUP BY partition_no, episode
