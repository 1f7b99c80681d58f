-- The session log against the delivered rows.
WITH delivered AS (
    SELECT session_id, count(*) AS n
    FROM (SELECT session_id, line_no, 1 FROM tracker_samples UNION SELECT session_id, line_no, 2 FROM gaze_exports
          UNION SELECT session_id, line_no, 3 FROM look_intervals)
    GROUP BY session_id
)
SELECT session_id, study, coalesce(n, 0) AS n_rows,
    CASE WHEN study IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'no_data'
         WHEN exclude_flag IS DISTINCT FROM 0 THEN 'excluded'
         WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM trial_orders) THEN 'no_order'
         WHEN family = 'tiers' AND primary_coder IS NULL THEN 'no_coder' ELSE 'ready' END AS status
FROM lab_sessions FULL JOIN delivered USING (session_id)
