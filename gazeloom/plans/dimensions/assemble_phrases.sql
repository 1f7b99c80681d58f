-- The phrase of each listed trial.
SELECT DISTINCT order_id, line_no, order_name || '-' || trial_num AS lab_trial_id,
    array_to_string([
        CASE WHEN t = 'Whe' THEN 'Wheres ' WHEN t = 'Fin' THEN 'Find ' WHEN t IN ('See', 'the') THEN t || ' '
             WHEN t IN ('hi', 'lo', 'faci', 'neut', 'B', 'V', 'D') THEN '' ELSE t END
        FOR t IN string_split(sound_stimulus, '_')], '') AS full_phrase
FROM trial_orders WHERE trial_num IS NOT NULL
