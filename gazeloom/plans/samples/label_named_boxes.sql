-- Each sample with the named box that contains it.
WITH lines AS (
    SELECT order_id, stimulus, boxes FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, stimulus ORDER BY line_no) = 1
), placed AS (
    SELECT session_id, line_no, stimulus, boxes,
        list_avg([v FOR v IN [try_cast(l_por_x AS DOUBLE), r_por_x] IF v BETWEEN 1 AND screen_w - 1]) AS x,
        screen_h - list_avg([v FOR v IN [l_por_y, r_por_y] IF v BETWEEN 1 AND screen_h - 1]) AS y
    FROM (SELECT DISTINCT * FROM tracker_samples) JOIN lab_sessions USING (session_id)
    JOIN lines USING (order_id, stimulus)
    WHERE family = 'tracker' AND row_type = 'SMP'
)
SELECT session_id, line_no, stimulus, x, y,
    [b.name FOR b IN boxes IF b.x < x AND x < b.x + b.w AND b.y < y AND y < b.y + b.h][-1] AS roi
FROM placed
