-- The curves once everything has arrived.
WITH shares AS (
    SELECT dataset_id, t_norm, administration_id, count(*) AS looks, avg((aoi = 'target')::INT) AS share
    FROM aoi_timepoints JOIN administrations USING (administration_id)
    WHERE t_norm IS NOT NULL AND aoi IN ('target', 'distractor') GROUP BY ALL
)
SELECT dataset_id, t_norm, count(*) AS n, sum(looks)::BIGINT AS n_looks, avg(share) AS accuracy
FROM shares GROUP BY dataset_id, t_norm
