-- The pooled curve by condition and year of age.
WITH looks AS (
    SELECT p.*, a.dataset_id, a.age, y.condition_name,
        CASE aoi WHEN 'target' THEN 1 WHEN 'distractor' THEN 0 END AS score
    FROM aoi_timepoints p JOIN administrations a USING (administration_id)
    LEFT JOIN trials t USING (trial_id)
    LEFT JOIN trial_types y ON y.trial_type_id = t.trial_type_id AND y.dataset_id = a.dataset_id
    WHERE t_norm IS NOT NULL
)
SELECT dataset_id, condition_name,
    CASE WHEN age <= 24 THEN '(12,24]' WHEN age <= 36 THEN '(24,36]'
         WHEN age <= 48 THEN '(36,48]' ELSE '(48,60]' END AS age_group,
    t_norm, count(score) AS n_looks, avg(score) AS target_pct
FROM looks WHERE age > 12 AND age < 60 GROUP BY ALL
