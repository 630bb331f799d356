WITH timed AS (
    SELECT *,
           epoch_ms(date_trunc('millisecond', record_ts)) AS record_ms,
           epoch_ms(date_trunc('millisecond', arrival_ts)) AS arrival_ms
    FROM input_records
), steps AS (
    SELECT partition_no, log_offset,
           log_offset - lag(log_offset) OVER in_order AS offset_step,
           arrival_ms - lag(arrival_ms) OVER in_order AS idle_ms,
           max(record_ms) OVER in_order - record_ms AS behind_ms
    FROM timed
    WINDOW in_order AS (PARTITION BY partition_no ORDER BY log_offset, record_id)
)
SELECT partition_no,
       count(*) AS records,
       count(*) FILTER (offset_step > 1) AS gaps,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS missing_offsets,
       count(*) FILTER (behind_ms > 0) AS out_of_order,
       max(behind_ms) AS max_behind_ms,
       greatest(max(idle_ms), 0) AS max_idle_ms
FROM steps
GROUP BY partition_no
