-- The pooled curve by word and year of age.
SELECT english_stimulus_label,
    CASE WHEN age <= 24 THEN '(12,24]' WHEN age <= 36 THEN '(24,36]'
         WHEN age <= 48 THEN '(36,48]' ELSE '(48,60]' END AS age_group,
    t_norm, count(DISTINCT a.dataset_id) AS n_datasets, count(*) FILTER (aoi IN ('target', 'distractor')) AS n_looks,
    avg(CASE aoi WHEN 'target' THEN 1 WHEN 'distractor' THEN 0 END) AS target_pct
FROM aoi_timepoints JOIN administrations a USING (administration_id) JOIN trials USING (trial_id)
JOIN trial_types USING (trial_type_id, dataset_id)
JOIN stimuli s ON s.stimulus_id = target_id AND s.dataset_id = a.dataset_id
WHERE t_norm IS NOT NULL AND age > 12 AND age < 60 AND english_stimulus_label IS NOT NULL GROUP BY ALL
