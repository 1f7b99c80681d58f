-- Mean accuracy after the word.
WITH looks AS (
    SELECT p.*, a.dataset_id, a.age, y.condition_name,
        CASE aoi WHEN 'target' THEN 1 WHEN 'distractor' THEN 0 END AS score
    FROM aoi_timepoints p JOIN administrations a USING (administration_id)
    LEFT JOIN trials t USING (trial_id)
    LEFT JOIN trial_types y ON y.trial_type_id = t.trial_type_id AND y.dataset_id = a.dataset_id
    WHERE t_norm IS NOT NULL
), shares AS (
    SELECT dataset_id, condition_name, administration_id, avg(score) AS share,
    CASE WHEN age <= 24 THEN '(12,24]' WHEN age <= 36 THEN '(24,36]'
         WHEN age <= 48 THEN '(36,48]' ELSE '(48,60]' END AS age_group
    FROM looks WHERE t_norm > 300 AND score IS NOT NULL AND age > 12 AND age < 60 GROUP BY ALL
)
SELECT dataset_id, condition_name, age_group, count(*) AS n, avg(share) AS mean_accuracy FROM shares GROUP BY ALL
