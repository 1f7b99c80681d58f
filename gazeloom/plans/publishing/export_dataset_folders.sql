-- A profile of each dataset and table, which an export must keep.
WITH all_rows AS (
    SELECT dataset_id, 'aoi_timepoints' AS table_name, r.aoi_timepoint_id AS id, to_json(r) AS cells,
        length(concat(r.aoi)) AS chars
    FROM aoi_timepoints r LEFT JOIN administrations USING (administration_id)
    UNION ALL
    SELECT dataset_id, 'administrations' AS table_name, r.administration_id AS id, to_json(r) AS cells,
        length(concat(r.lab_age_units, r.tracker, r.coding_method)) AS chars
    FROM administrations r
    UNION ALL
    SELECT dataset_id, 'trials' AS table_name, r.trial_id AS id, to_json(r) AS cells,
        length(concat('')) AS chars
    FROM trials r LEFT JOIN trial_types USING (trial_type_id)
    UNION ALL
    SELECT dataset_id, 'trial_types' AS table_name, r.trial_type_id AS id, to_json(r) AS cells,
        length(concat(r.full_phrase, r.full_phrase_language, r.target_side, r.lab_trial_id, r.condition_name))
            AS chars
    FROM trial_types r
    UNION ALL
    SELECT dataset_id, 'stimuli' AS table_name, r.stimulus_id AS id, to_json(r) AS cells,
        length(concat(r.original_stimulus_label, r.english_stimulus_label, r.stimulus_novelty,
            r.stimulus_image_path, r.lab_stimulus_id, r.image_description, r.image_description_source)) AS
            chars
    FROM stimuli r
)
SELECT dataset_id, table_name, count(*) AS n_rows,
    sum(len([t FOR t IN json_type(cells, '$.*') IF t = 'NULL']))::BIGINT AS n_nulls,
    sum(chars)::BIGINT AS n_chars, min(id) AS min_id, max(id) AS max_id
FROM all_rows GROUP BY dataset_id, table_name
