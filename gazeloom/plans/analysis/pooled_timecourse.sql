-- The share of target looks with all trials pooled.
WITH looks AS (
    SELECT p.*, a.dataset_id, a.age, y.condition_name,
        CASE aoi WHEN 'target' THEN 1 WHEN 'distractor' THEN 0 END AS score
    FROM aoi_timepoints p JOIN administrations a USING (administration_id)
    LEFT JOIN trials t USING (trial_id)
    LEFT JOIN trial_types y ON y.trial_type_id = t.trial_type_id AND y.dataset_id = a.dataset_id
    WHERE t_norm IS NOT NULL
)
SELECT dataset_id, condition_name, t_norm, count(*) AS n, avg(score) AS correct
FROM looks WHERE score IS NOT NULL GROUP BY ALL
