-- Children, visits and trials by year of age.
WITH visits AS (
    SELECT dataset_id, subject_id, CASE WHEN NOT isnan(age) THEN age END AS months, count(DISTINCT trial_id) AS n
    FROM aoi_timepoints JOIN administrations USING (administration_id) WHERE subject_id IS NOT NULL GROUP BY ALL
)
SELECT dataset_id,
    CASE WHEN months < 24 THEN 1 WHEN months < 36 THEN 2 WHEN months < 48 THEN 3 WHEN months >= 48 THEN 4 END AS age_year,
    count(DISTINCT subject_id) AS n_subjects, count(*) AS n_visits,
    sum(n)::BIGINT AS n_trials, min(n) AS min_trials, max(n) AS max_trials
FROM visits GROUP BY ALL
