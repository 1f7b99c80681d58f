-- The rows that break each rule.
SELECT 'aoi_timepoints' AS table_name, 'aoi_timepoint_id' AS column_name, 'key' AS rule,
    count(*) AS n_violations, min(aoi_timepoint_id) AS first_id
FROM aoi_timepoints WHERE aoi_timepoint_id IS NULL
    OR aoi_timepoint_id IN (SELECT aoi_timepoint_id FROM aoi_timepoints GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'administrations', 'administration_id', 'key', count(*), min(administration_id)
FROM administrations WHERE administration_id IS NULL
    OR administration_id IN (SELECT administration_id FROM administrations GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'trials', 'trial_id', 'key', count(*), min(trial_id)
FROM trials WHERE trial_id IS NULL
    OR trial_id IN (SELECT trial_id FROM trials GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'trial_types', 'trial_type_id', 'key', count(*), min(trial_type_id)
FROM trial_types WHERE trial_type_id IS NULL
    OR trial_type_id IN (SELECT trial_type_id FROM trial_types GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'stimuli', 'stimulus_id', 'key', count(*), min(stimulus_id)
FROM stimuli WHERE stimulus_id IS NULL
    OR stimulus_id IN (SELECT stimulus_id FROM stimuli GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'aoi_timepoints', 'trial_id', 'reference', count(*), min(aoi_timepoint_id)
FROM aoi_timepoints WHERE (trial_id IN (SELECT trial_id FROM trials)) IS NOT TRUE
UNION ALL SELECT 'aoi_timepoints', 'administration_id', 'reference', count(*), min(aoi_timepoint_id)
FROM aoi_timepoints WHERE (administration_id IN (SELECT administration_id FROM administrations)) IS NOT TRUE
UNION ALL SELECT 'trials', 'trial_type_id', 'reference', count(*), min(trial_id)
FROM trials WHERE (trial_type_id IN (SELECT trial_type_id FROM trial_types)) IS NOT TRUE
UNION ALL SELECT 'trial_types', 'target_id', 'reference', count(*), min(trial_type_id)
FROM trial_types WHERE (target_id IN (SELECT stimulus_id FROM stimuli)) IS NOT TRUE
UNION ALL SELECT 'trial_types', 'distractor_id', 'reference', count(*), min(trial_type_id)
FROM trial_types WHERE (distractor_id IN (SELECT stimulus_id FROM stimuli)) IS NOT TRUE
UNION ALL SELECT 'aoi_timepoints', 't_norm', 'required', count(*), min(aoi_timepoint_id)
FROM aoi_timepoints WHERE t_norm IS NULL
UNION ALL SELECT 'trials', 'trial_order', 'required', count(*), min(trial_id)
FROM trials WHERE trial_order IS NULL
UNION ALL SELECT 'administrations', 'subject_id', 'required', count(*), min(administration_id)
FROM administrations WHERE subject_id IS NULL
UNION ALL SELECT 'aoi_timepoints', 'aoi', 'domain', count(*), min(aoi_timepoint_id)
FROM aoi_timepoints WHERE (aoi IN ('target', 'distractor', 'other', 'missing')) IS NOT TRUE
UNION ALL SELECT 'trial_types', 'target_side', 'domain', count(*), min(trial_type_id)
FROM trial_types WHERE (target_side IN ('left', 'right')) IS NOT TRUE
UNION ALL SELECT 'stimuli', 'stimulus_novelty', 'domain', count(*), min(stimulus_id)
FROM stimuli WHERE (stimulus_novelty IN ('familiar', 'novel')) IS NOT TRUE
UNION ALL SELECT 'administrations', 'lab_age_units', 'domain', count(*), min(administration_id)
FROM administrations WHERE (lab_age_units IN ('months', 'days', 'years', 'whole years')) IS NOT TRUE
UNION ALL SELECT 'administrations', 'coding_method', 'domain', count(*), min(administration_id)
FROM administrations WHERE (coding_method IN ('eyetracking', 'manual gaze coding', 'preprocessed eyetracking')) IS NOT TRUE
