-- Looks from samples with look flags, every 25 ms, under the relation settings.
WITH samples AS (
    SELECT g.*, order_id, set_width, set_height,
        clock - min(clock) OVER (PARTITION BY session_id, trial_no) - coalesce(set_onset, 5400) AS t,
        CASE WHEN NOT isnan(gaze_x) THEN gaze_x END AS x, CASE WHEN NOT isnan(gaze_y) THEN gaze_y END AS y
    FROM gaze_exports g JOIN lab_sessions USING (session_id) LEFT JOIN settings USING (study)
    WHERE family = 'flags' AND trial_no IS NOT NULL AND clock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, trial_no, clock ORDER BY line_no) = 1
), grid AS (
    SELECT session_id, trial_no,
        25 * unnest(generate_series(ceil(min(t) / 25)::BIGINT, floor(max(t) / 25)::BIGINT)) AS t
    FROM samples GROUP BY session_id, trial_no
), lines AS (
    SELECT order_id, trial_num AS trial_no, target_side, condition_name FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, trial_num ORDER BY line_no) = 1
)
SELECT session_id, trial_no, grid.t AS t_norm, target_side, condition_name, x, y,
    CASE WHEN target_hit = '1' THEN 'target' WHEN distractor_hit = '1' THEN 'distractor'
         WHEN x BETWEEN 0 AND coalesce(set_width, 1920) AND y BETWEEN 0 AND coalesce(set_height, 1200) THEN 'other'
         ELSE 'missing' END AS aoi
FROM grid ASOF JOIN samples USING (session_id, trial_no, t) LEFT JOIN lines USING (order_id, trial_no)
