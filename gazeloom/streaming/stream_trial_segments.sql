-- The trials once everything has arrived.
WITH changes AS (
    SELECT *, stimulus IS DISTINCT FROM lag(stimulus) OVER (PARTITION BY session_id ORDER BY line_no) AS changed
    FROM (SELECT DISTINCT * FROM tracker_samples)
    WHERE time_us IS NOT NULL AND row_type = 'SMP' AND contains(stimulus, '_') AND NOT contains(stimulus, '.avi')
), runs AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY session_id ORDER BY line_no) - 1)::INT AS trial_order FROM changes
)
SELECT session_id, trial_order, stimulus, min(line_no) AS first_line, max(line_no) AS last_line,
    count(*) AS n_samples, max(time_us) - min(time_us) AS duration_us
FROM runs GROUP BY session_id, trial_order, stimulus
