-- Looks from frame logs, every 25 ms, under the relation settings.
WITH kept AS (
    SELECT DISTINCT i.*, order_id FROM look_intervals i JOIN lab_sessions USING (session_id)
    WHERE family = 'frames' AND code IN ('B', 'S', 'L', 'R')
), numbered AS (
    SELECT *, (sum((code = 'B')::INT) OVER (PARTITION BY session_id ORDER BY line_no) - 1)::INT AS trial_order,
        sum((code = 'B')::INT) OVER (PARTITION BY session_id) AS n_trials
    FROM kept
), expected AS (
    SELECT order_id, count(DISTINCT trial_num) AS n_trials FROM trial_orders GROUP BY order_id
), repaired AS (
    SELECT session_id, order_id, trial_order, line_no, code,
        CASE WHEN code = 'S' THEN max(end_pos) FILTER (code IN ('L', 'R')) OVER trial + 1 ELSE start_pos END AS a,
        CASE WHEN code = 'B' THEN min(start_pos) FILTER (code IN ('L', 'R')) OVER trial - 1
             WHEN code = 'S' THEN start_pos + 1 ELSE end_pos END AS b
    FROM numbered JOIN expected USING (order_id, n_trials) WHERE trial_order >= 0
    WINDOW trial AS (PARTITION BY session_id, trial_order)
    QUALIFY b > a
), onsets AS (
    -- In thousandths of a frame.
    SELECT session_id, coalesce(set_onset::BIGINT * 30, 68000) AS onset FROM lab_sessions LEFT JOIN settings USING (study)
), grid AS (
    SELECT session_id, order_id, trial_order, min(a) AS origin, onset,
        unnest(generate_series(ceil(-onset / 750)::BIGINT, floor(((max(b) - min(a)) * 1000 - onset) / 750)::BIGINT)) AS step
    FROM repaired JOIN onsets USING (session_id) GROUP BY session_id, order_id, trial_order, onset
), coded AS (
    SELECT g.session_id, g.order_id, g.trial_order, step, arg_min(code, line_no) AS code
    FROM grid g LEFT JOIN repaired r ON r.session_id = g.session_id AND r.trial_order = g.trial_order
        AND origin + floor((step * 750 + onset) / 1000) BETWEEN a AND b
    GROUP BY ALL
), lines AS (
    SELECT order_id, trial_num - 1 AS trial_order, target_side FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, trial_num ORDER BY line_no) = 1
)
SELECT session_id, trial_order, step * 25 AS t_norm, target_side,
    CASE WHEN code IN ('L', 'R') THEN if((code = 'L') = (target_side = 'left'), 'target', 'distractor')
         ELSE 'missing' END AS aoi
FROM coded JOIN lines USING (order_id, trial_order) WHERE target_side IN ('left', 'right')
