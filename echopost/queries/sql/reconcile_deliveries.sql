WITH changes AS (
    SELECT *, change_id = max(change_id) OVER (PARTITION BY partition_no, store_key) AS is_latest
    FROM payload_changelog
), stored AS (
    SELECT store_key, count(store_value) AS puts, count(*) - count(store_value) AS deletes,
           count(store_value) FILTER (is_latest) AS pending
    FROM changes
    GROUP BY store_key
), seen AS (
    SELECT CAST(record_key AS VARCHAR) AS store_key, count(DISTINCT date_trunc('millisecond', record_ts)) AS sent
    FROM sent_records
    WHERE regexp_full_match(CAST(record_key AS VARCHAR), '-?[0-9]+')
    GROUP BY ALL
), paired AS (
    SELECT store_key, coalesce(puts, 0) AS puts, coalesce(deletes, 0) AS deletes,
           coalesce(pending, 0) AS pending, coalesce(sent, 0) AS sent
    FROM stored FULL JOIN seen USING (store_key)
)
SELECT *, CASE WHEN deletes = sent THEN 'balanced' WHEN deletes > sent THEN 'unsent' ELSE 'undeleted' END AS status
FROM paired
