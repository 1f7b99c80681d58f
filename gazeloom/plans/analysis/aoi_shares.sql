-- The share of looks at each area, averaged over children.
WITH looks AS (
    SELECT *, unnest(['target', 'distractor', 'other', 'missing']) AS area
    FROM aoi_timepoints JOIN administrations USING (administration_id)
    WHERE t_norm IS NOT NULL AND subject_id IS NOT NULL AND aoi IN ('target', 'distractor', 'other', 'missing')
), shares AS (
    SELECT dataset_id, t_norm, area, subject_id, avg((aoi = area)::INT) AS share FROM looks GROUP BY ALL
)
SELECT dataset_id, t_norm, area AS aoi, count(*) AS n, avg(share) AS mean_share FROM shares GROUP BY ALL
