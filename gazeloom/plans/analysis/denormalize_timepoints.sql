-- Every timepoint with its dimensions.
SELECT aoi_timepoint_id, p.administration_id, p.trial_id, t_norm, aoi,
    CASE aoi WHEN 'target' THEN 1 WHEN 'distractor' THEN 0 END AS score,
    a.dataset_id, subject_id, CASE WHEN NOT isnan(age) THEN age END AS age, trial_order, condition_name, target_side,
    s.english_stimulus_label AS target_label, s.stimulus_novelty AS target_novelty,
    d.english_stimulus_label AS distractor_label, d.stimulus_novelty AS distractor_novelty
FROM aoi_timepoints p
LEFT JOIN administrations a ON a.administration_id = p.administration_id
LEFT JOIN trials t ON t.trial_id = p.trial_id
LEFT JOIN trial_types y ON y.trial_type_id = t.trial_type_id AND y.dataset_id = a.dataset_id
LEFT JOIN stimuli s ON s.stimulus_id = y.target_id AND s.dataset_id = y.dataset_id
LEFT JOIN stimuli d ON d.stimulus_id = y.distractor_id
