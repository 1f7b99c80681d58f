-- Included sessions by study and year of age.
WITH included AS (
    SELECT a.study, age IS NULL AND group_age IS NOT NULL AS estimated, coalesce(age, group_age) AS months,
        lower(trim(sex, ' ')) AS sex
    FROM ({{build_administrations}}) a
    JOIN ({{parse_session_paths}}) USING (session_id) JOIN lab_sessions USING (session_id)
)
SELECT study,
    CASE WHEN months < 24 THEN 1 WHEN months < 36 THEN 2 WHEN months < 48 THEN 3 WHEN months >= 48 THEN 4 END AS age_year,
    count(*) AS n_sessions, count(*) FILTER (sex IN ('f', 'female')) AS n_female,
    count(*) FILTER (sex IN ('m', 'male')) AS n_male, count(*) FILTER (estimated) AS n_estimated_ages,
    avg(months) AS mean_age
FROM included GROUP BY ALL
