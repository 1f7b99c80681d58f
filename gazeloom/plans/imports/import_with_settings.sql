-- The looks of five formats, each study under its own settings.
WITH settings AS (
    SELECT study, shortcite, onset_ms AS set_onset, screen_w AS set_width, screen_h AS set_height
    FROM ({{../../sources/last_settings}})
), looks AS (
    SELECT session_id, trial_no::VARCHAR AS trial, t_norm, aoi, NULL::BOOLEAN AS on_target FROM ({{flag_looks}})
    UNION ALL SELECT session_id, trial_order::VARCHAR, t_norm, aoi, NULL FROM ({{label_looks}})
    UNION ALL SELECT session_id, stimulus, t_norm, aoi, NULL FROM ({{tier_looks}})
    UNION ALL SELECT session_id, trial_order::VARCHAR, t_norm, aoi, NULL FROM ({{log_looks}})
    UNION ALL SELECT session_id, trial_order::VARCHAR, t_norm, NULL, on_target FROM ({{message_looks}})
)
SELECT session_id, trial, t_norm, study, family, shortcite, aoi, on_target
FROM looks JOIN lab_sessions USING (session_id) LEFT JOIN settings USING (study)
