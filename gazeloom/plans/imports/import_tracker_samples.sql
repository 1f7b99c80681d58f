-- Looks from binocular samples that name their stimulus, every 25 ms.
WITH kept AS (
    SELECT DISTINCT t.*, order_id, screen_w, screen_h
    FROM tracker_samples t JOIN lab_sessions USING (session_id)
    WHERE family = 'tracker' AND row_type = 'SMP' AND time_us IS NOT NULL
        AND contains(stimulus, '_') AND NOT contains(stimulus, '.avi')
), changes AS (
    SELECT *, stimulus IS DISTINCT FROM lag(stimulus) OVER (PARTITION BY session_id ORDER BY line_no) AS changed,
        list_avg([v FOR v IN [try_cast(l_por_x AS DOUBLE), r_por_x] IF v > 0 AND v < screen_w]) AS x,
        screen_h - list_avg([v FOR v IN [l_por_y, r_por_y] IF v > 0 AND v < screen_h]) AS y
    FROM kept
), runs AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY session_id ORDER BY line_no) - 1)::INT AS trial_order
    FROM changes
), lines AS (
    SELECT * EXCLUDE (line_no) FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, stimulus ORDER BY line_no) = 1
), timed AS (
    SELECT *, round_even((time_us - min(time_us) OVER (PARTITION BY session_id, trial_order)) / 1000, 0)::BIGINT
        - onset_ms AS t
    FROM runs JOIN lines USING (order_id, stimulus)
    WHERE onset_ms IS NOT NULL AND target_side IN ('left', 'right')
), samples AS (
    SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY session_id, trial_order, t ORDER BY line_no) = 1
), grid AS (
    SELECT session_id, trial_order,
        25 * unnest(generate_series(ceil(min(t) / 25)::BIGINT, floor(max(t) / 25)::BIGINT)) AS t
    FROM samples GROUP BY session_id, trial_order
)
SELECT session_id, trial_order, grid.t AS t_norm, stimulus, x, y,
    CASE WHEN x IS NULL OR y IS NULL THEN 'missing'
         WHEN x > l_x_min AND x < l_x_max AND y > l_y_min AND y < l_y_max
             THEN if(target_side = 'left', 'target', 'distractor')
         WHEN x > r_x_min AND x < r_x_max AND y > r_y_min AND y < r_y_max
             THEN if(target_side = 'right', 'target', 'distractor')
         ELSE 'other' END AS aoi
FROM grid ASOF JOIN samples USING (session_id, trial_order, t)
