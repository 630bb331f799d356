-- DuckDB cannot replace bad bytes with U+FFFD, so this needs producer names that are valid UTF-8.
WITH timed AS (
    SELECT *,
           epoch_ms(date_trunc('millisecond', record_ts)) AS record_ms,
           epoch_ms(date_trunc('millisecond', arrival_ts)) AS arrival_ms
    FROM input_records
), lags AS (
    SELECT decode(list_filter(headers, lambda header: header.key = 'producer')[-1].value) AS producer,
           arrival_ms - record_ms AS lag_ms
    FROM timed
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY producer ORDER BY lag_ms) AS place,
           count(*) OVER (PARTITION BY producer) AS total
    FROM lags
)
SELECT producer,
       count(*) AS records,
       count(*) FILTER (lag_ms < 0) AS future_dated,
       count(*) FILTER (lag_ms > 60000) AS overdue,
       min(lag_ms) AS min_lag_ms,
       min(lag_ms) FILTER (place * 100 >= total * 50) AS p50_lag_ms,
       min(lag_ms) FILTER (place * 100 >= total * 95) AS p95_lag_ms,
       min(lag_ms) FILTER (place * 100 >= total * 99) AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM ranked
GROUP BY producer
