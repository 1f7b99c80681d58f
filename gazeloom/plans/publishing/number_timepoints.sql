-- Dense ids for all timepoints and within each dataset.
SELECT aoi_timepoint_id, dataset_id,
    row_number() OVER (ORDER BY dataset_id, administration_id, trial_id, t_norm, aoi_timepoint_id) - 1 AS global_id,
    row_number() OVER (
        PARTITION BY dataset_id ORDER BY administration_id, trial_id, t_norm, aoi_timepoint_id) - 1 AS local_id
FROM aoi_timepoints LEFT JOIN administrations USING (administration_id)
