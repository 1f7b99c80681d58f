-- Looks from samples with region hits, every 25 ms.
WITH lines AS (
    SELECT order_id, stimulus AS media_name, onset_ms FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, stimulus ORDER BY line_no) = 1
), samples AS (
    SELECT g.*, clock - min(clock) OVER (PARTITION BY session_id, media_name) - onset_ms AS t
    FROM gaze_exports g JOIN lab_sessions USING (session_id) JOIN lines USING (order_id, media_name)
    WHERE family = 'hits' AND clock IS NOT NULL AND onset_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, media_name, clock ORDER BY line_no) = 1
), grid AS (
    SELECT session_id, media_name,
        25 * unnest(generate_series(ceil(min(t) / 25)::BIGINT, floor(max(t) / 25)::BIGINT)) AS t
    FROM samples GROUP BY session_id, media_name
)
SELECT session_id, media_name, grid.t AS t_norm, split_part(media_name, '_', 1) AS target,
    CASE WHEN contains(media_name, 'right') THEN 'right' WHEN contains(media_name, 'left') THEN 'left' END AS target_side,
    CASE WHEN target_hit IN ('1', 'True') AND distractor_hit IN ('0', 'False') THEN 'target'
         WHEN target_hit IN ('0', 'False') AND distractor_hit IN ('1', 'True') THEN 'distractor'
         WHEN gaze_type IN ('Fixation', 'Saccade') THEN 'other' ELSE 'missing' END AS aoi
FROM grid ASOF JOIN samples USING (session_id, media_name, t)
