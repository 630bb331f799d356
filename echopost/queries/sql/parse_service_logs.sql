WITH lines AS (
    SELECT DISTINCT log_id, worker, left(line_text, 24) AS time_text, substr(line_text, 25) AS event
    FROM service_logs
), timed AS (
    SELECT *, try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ') AS logged FROM lines
), known AS (
    SELECT log_id, logged, split_part(event, ' ', 2) AS kind, event
    FROM timed
    WHERE strftime(logged, '%Y-%m-%dT%H:%M:%S.%gZ') = time_text
      AND (regexp_full_match(event, ' lag key=-?\d{1,18} seconds=-?\d{1,18}')
           OR regexp_full_match(event, ' (sent|resume) key=-?\d{1,18}')
           OR regexp_full_match(event, ' state from=[A-Z_]+ to=[A-Z_]+'))
)
SELECT log_id, worker,
       coalesce(kind, 'other') AS kind,
       epoch_ms(logged) AS logged_ms,
       nullif(regexp_extract(known.event, 'key=(\S+)', 1), '') AS store_key,
       TRY_CAST(regexp_extract(known.event, 'seconds=(\S+)', 1) AS BIGINT) AS lag_s,
       nullif(regexp_extract(known.event, 'from=(\S+)', 1), '') AS from_state,
       nullif(regexp_extract(known.event, 'to=(\S+)', 1), '') AS to_state
FROM lines LEFT JOIN known USING (log_id)
