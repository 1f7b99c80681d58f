-- The registry after all years have been merged.
WITH arrivals AS (
    SELECT study, session_id, upper(trim(lab_subject_id, ' ')) AS code,
        row_number() OVER (ORDER BY year(tested_at) NULLS LAST, session_id) AS arrival,
        CASE WHEN lower(trim(sex, ' ')) IN ('m', 'male') THEN 'male'
             WHEN lower(trim(sex, ' ')) IN ('f', 'female') THEN 'female' END AS stated
    FROM lab_sessions
)
SELECT study, code AS lab_subject_id, row_number() OVER (PARTITION BY study ORDER BY min(arrival)) - 1 AS subject_id,
    coalesce(arg_max(stated, arrival) FILTER (stated IS NOT NULL), 'unspecified') AS sex,
    count(*) AS n_sessions, arg_max(session_id, arrival) AS last_session_id
FROM arrivals WHERE code <> '' GROUP BY study, code
