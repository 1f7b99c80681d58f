-- Timepoints whose references don't hold.
SELECT aoi_timepoint_id, p.administration_id, p.trial_id,
    CASE WHEN a.administration_id IS NULL THEN 'no_administration' WHEN t.trial_id IS NULL THEN 'no_trial'
         WHEN y.trial_type_id IS NULL THEN 'no_trial_type'
         WHEN y.dataset_id <> a.dataset_id THEN 'other_dataset' END AS reason
FROM aoi_timepoints p
LEFT JOIN administrations a ON a.administration_id = p.administration_id
LEFT JOIN trials t ON t.trial_id = p.trial_id
LEFT JOIN trial_types y ON y.trial_type_id = t.trial_type_id
WHERE reason IS NOT NULL
