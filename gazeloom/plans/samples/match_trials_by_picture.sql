-- Recorded picture pairs matched to listed trials.
WITH pairs AS (
    SELECT session_id, order_id, stimulus, string_split(regexp_replace(stimulus, '\.jpg$', ''), '_') AS pics,
        count(DISTINCT line_no) AS n_samples
    FROM tracker_samples JOIN lab_sessions USING (session_id)
    WHERE family = 'tracker' AND row_type = 'SMP' AND contains(stimulus, '_') AND NOT contains(stimulus, '.avi')
    GROUP BY session_id, order_id, stimulus
)
SELECT session_id, p.stimulus, pics[1] AS left_pic, pics[2] AS right_pic, target_side, trial_num, condition_name, n_samples
FROM pairs p LEFT JOIN trial_orders o ON o.order_id = p.order_id
    AND (target_side = 'left' AND left_image = pics[1] OR target_side = 'right' AND right_image = pics[2])
QUALIFY row_number() OVER (PARTITION BY session_id, p.stimulus ORDER BY target_side, line_no) = 1
