WITH lines AS (
    SELECT DISTINCT log_id, worker, left(line_text, 24) AS time_text, substr(line_text, 25) AS event
    FROM service_logs
), timed AS (
    SELECT *, try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ') AS logged FROM lines
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY worker ORDER BY logged, log_id) AS line_no,
           count(*) OVER (PARTITION BY worker) AS line_count
    FROM timed
    WHERE strftime(logged, '%Y-%m-%dT%H:%M:%S.%gZ') = time_text
      AND regexp_full_match(event, ' (resume key=\S+|state from=\S+ to=\S+)')
), states AS (
    SELECT log_id, worker, line_no, epoch_ms(logged) AS logged_ms,
           substr(split_part(event, ' ', 3), 6) AS from_state,
           substr(split_part(event, ' ', 4), 4) AS to_state,
           coalesce(lead(line_no) OVER (PARTITION BY worker ORDER BY line_no) - 1, line_count) - line_no AS resumed
    FROM numbered
    WHERE starts_with(event, ' state')
), returns AS (
    SELECT * FROM states WHERE to_state = 'RUNNING'
)
SELECT down.log_id, down.worker, down.to_state,
       down.logged_ms AS down_ms,
       up.logged_ms AS up_ms,
       up.logged_ms - down.logged_ms AS downtime_ms,
       coalesce(up.resumed, 0) AS resumed
FROM states AS down
ASOF LEFT JOIN returns AS up ON down.worker = up.worker AND down.line_no < up.line_no
WHERE down.from_state = 'RUNNING' AND down.to_state <> 'RUNNING'
