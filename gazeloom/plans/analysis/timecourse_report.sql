-- Accuracy over time across administrations, overall and by condition.
WITH looks AS (
    SELECT p.*, a.dataset_id, a.age, y.condition_name,
        CASE aoi WHEN 'target' THEN 1 WHEN 'distractor' THEN 0 END AS score
    FROM aoi_timepoints p JOIN administrations a USING (administration_id)
    LEFT JOIN trials t USING (trial_id)
    LEFT JOIN trial_types y ON y.trial_type_id = t.trial_type_id AND y.dataset_id = a.dataset_id
    WHERE t_norm IS NOT NULL
), shares AS (
    SELECT dataset_id, 'all' AS scope, NULL AS condition_name, t_norm, avg(score) AS share
    FROM looks GROUP BY dataset_id, t_norm, administration_id
    UNION ALL
    SELECT dataset_id, 'condition', condition_name, t_norm, avg(score)
    FROM looks GROUP BY dataset_id, condition_name, t_norm, administration_id
), sizes AS (
    SELECT dataset_id, count(DISTINCT administration_id) AS size FROM looks GROUP BY dataset_id
)
SELECT dataset_id, scope, condition_name, t_norm, count(share) AS n, avg(share) AS accuracy,
    stddev_samp(share) AS sd_accuracy, stddev_samp(share) / sqrt(count(share)) AS se_accuracy
FROM shares JOIN sizes USING (dataset_id)
GROUP BY dataset_id, scope, condition_name, t_norm, size HAVING count(share) > size / 3
