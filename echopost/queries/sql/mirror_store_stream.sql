SELECT partition_no, store_key, change_id, store_value, epoch_ms(date_trunc('millisecond', change_ts)) AS changed_ms
FROM payload_changelog
QUALIFY change_id = max(change_id) OVER (PARTITION BY partition_no, store_key) AND store_value IS NOT NULL
