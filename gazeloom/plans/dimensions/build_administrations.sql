-- Included sessions with ages in months.
WITH included AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(trim(lab_age, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN lab_age::DOUBLE END AS lab_age)
    FROM lab_sessions WHERE exclude_flag = 0
)
SELECT session_id, study, row_number() OVER (PARTITION BY study ORDER BY session_id) - 1 AS administration_id,
    CASE lab_age_units WHEN 'months' THEN lab_age WHEN 'days' THEN lab_age / 30.4375
        WHEN 'years' THEN round_even(lab_age * 12, 0) WHEN 'whole years' THEN lab_age * 12 + 6 END AS age,
    lab_age, lab_age_units, screen_w AS monitor_size_x, screen_h AS monitor_size_y, sample_rate, tracker,
    CASE WHEN family IN ('tracker', 'messages', 'flags', 'labels') THEN 'eyetracking'
         WHEN family IN ('frames', 'tiers') THEN 'manual gaze coding'
         WHEN family IN ('hits', 'steps') THEN 'preprocessed eyetracking' END AS coding_method
FROM included
