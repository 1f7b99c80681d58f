-- The lists that open with each recording's first stimulus.
WITH firsts AS (
    SELECT session_id, arg_min(stimulus, line_no) AS first_stimulus FROM tracker_samples
    WHERE row_type = 'SMP' AND contains(stimulus, '_') AND NOT contains(stimulus, '.avi') GROUP BY session_id
), openings AS (
    SELECT order_id AS candidate, study, stimulus AS first_stimulus FROM trial_orders WHERE stimulus IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
)
SELECT session_id, first_stimulus, count(candidate) AS n_candidates,
    CASE WHEN count(candidate) = 1 THEN min(candidate) END AS inferred_order_id,
    CASE WHEN order_id IS NOT NULL THEN count(*) FILTER (candidate = order_id) > 0 END AS agrees
FROM firsts JOIN lab_sessions USING (session_id) LEFT JOIN openings USING (study, first_stimulus)
WHERE family = 'tracker' GROUP BY session_id, first_stimulus, order_id
