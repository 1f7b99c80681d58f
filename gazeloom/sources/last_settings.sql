-- The last entry of each study's settings.
SELECT * FROM study_settings QUALIFY setting_id = max(setting_id) OVER (PARTITION BY study)
