-- Samples in evenly spaced bins.
WITH used AS (
    SELECT DISTINCT t.*, sample_rate FROM tracker_samples t JOIN lab_sessions USING (session_id)
    WHERE family = 'tracker' AND sample_rate > 0 AND time_us IS NOT NULL
        AND row_type = 'SMP' AND contains(stimulus, '_') AND NOT contains(stimulus, '.avi')
), changes AS (
    SELECT *, stimulus IS DISTINCT FROM lag(stimulus) OVER (PARTITION BY session_id ORDER BY line_no) AS changed,
        min([time_us, line_no]) OVER (PARTITION BY session_id, stimulus) AS first_shown
    FROM used
), runs AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY session_id ORDER BY line_no) AS run,
        dense_rank() OVER (PARTITION BY session_id ORDER BY first_shown)::INT AS tr_num
    FROM changes
), placed AS (
    SELECT *, time_us - min(time_us) OVER whole AS elapsed, max(time_us) OVER whole - min(time_us) OVER whole AS span,
        row_number() OVER (PARTITION BY session_id, run ORDER BY line_no) AS time_bin,
        round_even(1000 / sample_rate, 0)::BIGINT AS step
    FROM runs WINDOW whole AS (PARTITION BY session_id, run)
)
SELECT session_id, line_no, stimulus, tr_num, round_even(elapsed * sample_rate / 1000000, 0)::BIGINT AS sample_no,
    time_bin, CASE WHEN (time_bin - 1) * step <= span / 1000 THEN (time_bin - 1) * step END AS bin_ms
FROM placed
