-- Frames that a log codes twice or not at all.
WITH looks AS (
    SELECT *, (sum((code = 'B')::INT) OVER (PARTITION BY session_id ORDER BY line_no) - 1)::INT AS trial_order
    FROM (SELECT DISTINCT i.* FROM look_intervals i JOIN lab_sessions USING (session_id) WHERE family = 'frames')
    QUALIFY trial_order >= 0 AND code IN ('L', 'R') AND end_pos > start_pos
), frames AS (
    SELECT session_id, trial_order, frame, count(*) AS n, count(DISTINCT code) AS sides
    FROM (SELECT *, unnest(generate_series(start_pos, end_pos)) AS frame FROM looks) GROUP BY ALL
)
SELECT session_id, trial_order, n_looks, max(frame) - min(frame) + 1 AS n_frames, n_frames - count(*) AS n_uncovered,
    count(*) FILTER (n > 1) AS n_overlapping, count(*) FILTER (sides > 1) AS n_conflicting
FROM frames JOIN (SELECT session_id, trial_order, count(*) AS n_looks FROM looks GROUP BY ALL)
    USING (session_id, trial_order)
GROUP BY session_id, trial_order, n_looks
