-- Each sample with the last message above it.
WITH filled AS (
    SELECT *, last_value(CASE WHEN row_type = 'MSG' AND starts_with(l_por_x, '# Message: ') THEN l_por_x[12:] END
        IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY line_no) AS message
    FROM (SELECT DISTINCT * FROM tracker_samples) QUALIFY row_type = 'SMP'
), changes AS (
    SELECT *, message IS DISTINCT FROM lag(message, 1, message) OVER (PARTITION BY session_id ORDER BY line_no) AS changed
    FROM filled
), runs AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY session_id ORDER BY line_no)::BIGINT AS run_no FROM changes
)
SELECT session_id, line_no, message, run_no, time_us - min(time_us) OVER (PARTITION BY session_id, run_no) AS t_us
FROM runs
