-- Gaze direction against coded accuracy.
SELECT study, look_label, count(*) FILTER (target_hit = '1') AS n_hit, count(*) FILTER (target_hit = '0') AS n_miss,
    count(*) - n_hit - n_miss AS n_uncoded
FROM (SELECT DISTINCT * FROM gaze_exports) JOIN lab_sessions USING (session_id)
WHERE family = 'steps' GROUP BY study, look_label
