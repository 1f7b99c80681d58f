-- Lost gaze per ten seconds once everything has arrived.
WITH samples AS (
    SELECT session_id, floor(epoch(recorded_at) / 10)::BIGINT * 10 AS window_start,
        list_avg([v FOR v IN [try_cast(l_por_x AS DOUBLE), r_por_x] IF v > 0 AND v < screen_w]) AS x,
        screen_h - list_avg([v FOR v IN [l_por_y, r_por_y] IF v > 0 AND v < screen_h]) AS y
    FROM (SELECT DISTINCT * FROM tracker_samples) JOIN lab_sessions USING (session_id)
    WHERE row_type = 'SMP' AND screen_w IS NOT NULL AND screen_h IS NOT NULL
)
SELECT session_id, window_start, count(*) AS n_samples, count(*) FILTER (x IS NULL OR y IS NULL) AS n_lost,
    n_lost / n_samples AS loss_share
FROM samples GROUP BY session_id, window_start
