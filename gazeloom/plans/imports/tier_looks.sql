-- Looks from the primary coder's annotation tier, every 25 ms, under the relation settings.
WITH lines AS (
    SELECT order_id, stimulus, target_side FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, stimulus ORDER BY line_no) = 1
), marks AS (
    SELECT session_id, code AS stimulus, start_pos AS origin, end_pos AS finish FROM look_intervals
    QUALIFY row_number() OVER (PARTITION BY session_id, code ORDER BY line_no) = 1
), points AS (
    SELECT session_id, primary_coder, stimulus, target_side, origin, coalesce(set_onset, 3155) AS onset,
        unnest(generate_series(origin, finish, 40)) AS point
    FROM lab_sessions LEFT JOIN settings USING (study) JOIN lines USING (order_id) JOIN marks USING (session_id, stimulus)
    WHERE family = 'tiers' AND primary_coder IS NOT NULL AND target_side IN ('left', 'right')
), coded AS (
    SELECT p.session_id, stimulus, target_side, point - origin - onset AS t, replace(code, ' ', '') AS code
    FROM points p LEFT JOIN look_intervals i ON i.session_id = p.session_id AND tier = primary_coder
        AND start_pos <= point AND point < end_pos
    QUALIFY row_number() OVER (PARTITION BY p.session_id, stimulus, point ORDER BY line_no) = 1
), grid AS (
    SELECT session_id, stimulus,
        25 * unnest(generate_series(ceil(min(t) / 25)::BIGINT, floor(max(t) / 25)::BIGINT)) AS t
    FROM coded GROUP BY session_id, stimulus
)
SELECT session_id, stimulus, grid.t AS t_norm, target_side,
    CASE WHEN code IS NULL THEN 'missing'
         WHEN code IN ('L', 'R') THEN if((code = 'L') = (target_side = 'right'), 'target', 'distractor')
         ELSE 'other' END AS aoi
FROM grid ASOF JOIN coded USING (session_id, stimulus, t)
