-- Looks from samples numbered by step, every 25 ms.
WITH samples AS (
    SELECT g.*, order_id, (clock - 1) * 1000 / sample_rate AS t
    FROM gaze_exports g JOIN lab_sessions USING (session_id)
    WHERE family = 'steps' AND sample_rate > 0 AND trial_no IS NOT NULL AND clock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, trial_no, clock ORDER BY line_no) = 1
), grid AS (
    SELECT session_id, trial_no,
        25 * unnest(generate_series(ceil(min(t) / 25)::BIGINT, floor(max(t) / 25)::BIGINT)) AS t
    FROM samples GROUP BY session_id, trial_no
), lines AS (
    SELECT order_id, trial_num AS trial_no, target_side, condition_name FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, trial_num ORDER BY line_no) = 1
)
SELECT session_id, trial_no, grid.t AS t_norm, target_side, condition_name,
    CASE WHEN look_label = 'A' THEN 'missing' WHEN look_label = 'T' THEN 'other'
         WHEN target_hit = '0' THEN 'distractor' WHEN target_hit = '1' THEN 'target' ELSE 'missing' END AS aoi
FROM grid ASOF JOIN samples USING (session_id, trial_no, t) LEFT JOIN lines USING (order_id, trial_no)
