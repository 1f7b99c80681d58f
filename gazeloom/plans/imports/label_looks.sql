-- Looks from labelled samples in screen shares, every 25 ms, under the relation settings.
WITH samples AS (
    SELECT g.*, order_id,
        dense_rank() OVER (PARTITION BY session_id ORDER BY block_no, trial_no)::INT AS trial_order,
        (clock - min(clock) OVER (PARTITION BY session_id, block_no, trial_no) - coalesce(set_onset, 1015.93))::DOUBLE AS t,
        CASE WHEN NOT isnan(gaze_x) THEN gaze_x * screen_w END AS x,
        CASE WHEN NOT isnan(gaze_y) THEN gaze_y * screen_h END AS y
    FROM gaze_exports g JOIN lab_sessions USING (session_id) LEFT JOIN settings USING (study)
    WHERE family = 'labels' AND block_no IS NOT NULL AND trial_no IS NOT NULL AND clock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, block_no, trial_no, clock ORDER BY line_no) = 1
), grid AS (
    SELECT session_id, trial_order,
        25 * unnest(generate_series(ceil(min(t) / 25)::BIGINT, floor(max(t) / 25)::BIGINT)) AS t
    FROM samples GROUP BY session_id, trial_order
), lines AS (
    SELECT order_id, stimulus AS media_name, condition_name FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, stimulus ORDER BY line_no) = 1
)
SELECT session_id, trial_order, grid.t AS t_norm, block_no, trial_no, condition_name, x, y,
    CASE WHEN look_label IS NULL THEN 'missing' WHEN look_label = 'Target' THEN 'target'
         WHEN look_label = 'Distractor' THEN 'distractor' WHEN look_label = 'tracked' THEN 'other'
         ELSE 'none_of' END AS aoi
FROM grid ASOF JOIN samples USING (session_id, trial_order, t) LEFT JOIN lines USING (order_id, media_name)
