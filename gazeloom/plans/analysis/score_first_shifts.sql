-- Each trial's first shift after the word.
WITH looks AS (
    FROM aoi_timepoints
    WHERE administration_id IS NOT NULL AND trial_id IS NOT NULL AND t_norm >= 0
        AND aoi IN ('target', 'distractor', 'other', 'missing')
    QUALIFY row_number() OVER (PARTITION BY administration_id, trial_id, t_norm ORDER BY aoi_timepoint_id) = 1
), steps AS (
    SELECT *, lead(aoi) OVER (PARTITION BY administration_id, trial_id ORDER BY t_norm) AS next_aoi FROM looks
), shifts AS (
    SELECT administration_id, trial_id, arg_min(aoi, t_norm) AS first_aoi,
        arg_min(next_aoi, t_norm) FILTER (next_aoi <> aoi) AS second_aoi, min(t_norm) FILTER (next_aoi <> aoi) AS rt
    FROM steps GROUP BY administration_id, trial_id
)
SELECT administration_id, trial_id, first_aoi, second_aoi,
    CASE WHEN second_aoi IS NULL THEN 'no_shift' WHEN first_aoi = 'missing' THEN 'shift_not_categorized'
         ELSE translate(first_aoi[1] || '_' || second_aoi[1], 'tdom', 'TDCA') END AS shift_type,
    rt, CASE WHEN rt IS NOT NULL THEN if(ends_with(shift_type, '_T'), 'correct', 'incorrect') END AS shift_accuracy
FROM shifts
