-- Each administration's own curve.
SELECT administration_id, t_norm, dataset_id, count(*) AS n, avg((aoi = 'target')::INT) AS mean_accuracy
FROM aoi_timepoints JOIN administrations USING (administration_id)
WHERE t_norm IS NOT NULL AND aoi IN ('target', 'distractor') GROUP BY ALL HAVING count(*) > 10
