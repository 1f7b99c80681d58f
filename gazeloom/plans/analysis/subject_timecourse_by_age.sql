-- Curves in which a child counts once per age group.
WITH shares AS (
    SELECT dataset_id, if(age < 21, '18-month-olds', '24-month-olds') AS age_group, t_norm, subject_id,
        avg((aoi = 'target')::INT) AS share
    FROM aoi_timepoints JOIN administrations USING (administration_id)
    WHERE t_norm IS NOT NULL AND subject_id IS NOT NULL AND aoi IN ('target', 'distractor') GROUP BY ALL
)
SELECT dataset_id, age_group, t_norm, count(*) AS n, avg(share) AS accuracy, stddev_samp(share) AS sd_accuracy
FROM shares GROUP BY ALL
