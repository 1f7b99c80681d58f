-- Frame logs with an unexpected number of trials.
SELECT * FROM (
    SELECT session_id, study,
        (SELECT count(DISTINCT line_no) FROM look_intervals WHERE session_id = s.session_id AND code = 'B') AS n_begun,
        (SELECT count(DISTINCT line_no) FROM look_intervals WHERE session_id = s.session_id AND code = 'S') AS n_stopped,
        (SELECT count(DISTINCT trial_num) FROM trial_orders WHERE order_id = s.order_id GROUP BY order_id) AS n_expected
    FROM lab_sessions s WHERE family = 'frames'
)
WHERE n_expected IS NULL OR n_expected <> n_begun OR n_expected <> n_stopped
