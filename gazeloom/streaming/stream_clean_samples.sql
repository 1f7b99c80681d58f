-- The clean samples once everything has arrived.
SELECT session_id, line_no, study, time_us, stimulus,
    list_avg([v FOR v IN [try_cast(l_por_x AS DOUBLE), r_por_x] IF v > 0 AND v < screen_w]) AS x,
    screen_h - list_avg([v FOR v IN [l_por_y, r_por_y] IF v > 0 AND v < screen_h]) AS y
FROM (SELECT DISTINCT * FROM tracker_samples) JOIN lab_sessions USING (session_id) WHERE row_type = 'SMP'
