-- Included children who have data.
WITH used AS (
    SELECT session_id, study, coalesce(native_language, 'eng') AS native_language,
        array_to_string([if(regexp_full_match(p, '[0-9]'), '0' || p, p)
            FOR p IN string_split(upper(trim(lab_subject_id, ' ')), '_')], '_') AS code,
        CASE WHEN lower(trim(sex, ' ')) IN ('m', 'male') THEN 'male'
             WHEN lower(trim(sex, ' ')) IN ('f', 'female') THEN 'female' ELSE 'unspecified' END AS sex
    FROM lab_sessions
    WHERE exclude_flag = 0 AND session_id IN (
        SELECT session_id FROM tracker_samples UNION SELECT session_id FROM gaze_exports
        UNION SELECT session_id FROM look_intervals)
)
SELECT study, code AS lab_subject_id,
    row_number() OVER (PARTITION BY study ORDER BY min(session_id)) - 1 AS subject_id,
    arg_min(sex, session_id) AS sex, arg_min(native_language, session_id) AS native_language,
    count(*) AS n_sessions
FROM used WHERE code <> '' GROUP BY study, code
