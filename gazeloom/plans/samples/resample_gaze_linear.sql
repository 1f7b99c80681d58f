-- Gaze positions interpolated to every 25 ms.
WITH knots AS (
    SELECT session_id, block_no, trial_no,
        dense_rank() OVER (ORDER BY session_id, block_no, trial_no) AS trial,
        clock - min(clock) OVER (PARTITION BY session_id, block_no, trial_no) AS t,
        CASE WHEN NOT isnan(gaze_x) THEN gaze_x END AS x, CASE WHEN NOT isnan(gaze_y) THEN gaze_y END AS y
    FROM gaze_exports JOIN lab_sessions USING (session_id)
    WHERE family IN ('flags', 'labels') AND trial_no IS NOT NULL AND clock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, block_no, trial_no, clock ORDER BY line_no) = 1
), grid AS (
    SELECT trial, unnest(generate_series(0, max(t), 25)) AS t FROM knots GROUP BY trial
)
SELECT a.session_id, a.block_no, a.trial_no, g.t,
    if(a.t = b.t, a.x, a.x + (b.x - a.x) * (g.t - a.t) / (b.t - a.t)) AS x,
    if(a.t = b.t, a.y, a.y + (b.y - a.y) * (g.t - a.t) / (b.t - a.t)) AS y
FROM grid g
ASOF JOIN knots a ON a.trial = g.trial AND g.t >= a.t
ASOF JOIN knots b ON b.trial = g.trial AND g.t <= b.t
