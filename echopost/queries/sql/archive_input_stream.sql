WITH dated AS (
    SELECT *, make_timestamp(epoch_us(arrival_ts)) AS arrival_utc FROM input_records
)
SELECT CAST(arrival_utc AS DATE) AS arrival_date,
       CAST(hour(arrival_utc) AS INTEGER) AS arrival_hour,
       partition_no,
       count(*) AS records,
       count(*) - count(record_value) AS null_values,
       min(log_offset) AS first_offset,
       max(log_offset) AS last_offset,
       CAST(coalesce(sum(octet_length(record_key)), 0) AS BIGINT) AS key_bytes,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes,
       CAST(coalesce(sum(len(headers)), 0) AS BIGINT) AS header_count
FROM dated
GROUP BY ALL
