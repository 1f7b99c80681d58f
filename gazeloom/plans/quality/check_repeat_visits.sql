-- Children with several sessions in the log.
WITH spelled AS (
    SELECT *, array_to_string([if(regexp_full_match(p, '[0-9]'), '0' || p, p)
            FOR p IN string_split(upper(trim(lab_subject_id, ' ')), '_')], '_') AS code
    FROM lab_sessions
)
SELECT study, code AS lab_subject_id, count(*) AS n_sessions,
    count(DISTINCT spelled.lab_subject_id) > 1 AS spelling_differs,
    count(DISTINCT lower(trim(sex, ' '))[1]) FILTER (lower(trim(sex, ' ')) IN ('m', 'male', 'f', 'female')) > 1
        AS sex_differs,
    count(order_id) > count(DISTINCT order_id) AS list_repeated
FROM spelled WHERE code <> '' GROUP BY study, code HAVING count(*) > 1
