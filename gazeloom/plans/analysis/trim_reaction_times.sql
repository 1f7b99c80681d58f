-- Reaction times within two standard deviations of their condition's mean.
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
SELECT administration_id, trial_id, a.dataset_id, condition_name, rt,
    round_even(avg(rt) OVER alike - 2 * stddev_samp(rt) OVER alike, 3) AS cut_lower,
    round_even(avg(rt) OVER alike + 2 * stddev_samp(rt) OVER alike, 3) AS cut_upper
FROM shifts JOIN administrations a USING (administration_id) LEFT JOIN trials t USING (trial_id)
LEFT JOIN trial_types y ON y.trial_type_id = t.trial_type_id AND y.dataset_id = a.dataset_id
WHERE rt IS NOT NULL
WINDOW alike AS (PARTITION BY a.dataset_id, condition_name)
QUALIFY rt BETWEEN cut_lower AND cut_upper
