-- Coded frames, re-centred on the noun.
WITH coded AS (
    SELECT DISTINCT *, tr_num::BIGINT AS trial_num,
        CASE WHEN regexp_full_match(crit_onset, '[0-9]+') THEN crit_onset::BIGINT END AS own
    FROM coding_sheets WHERE sub_num IS NOT NULL AND regexp_full_match(tr_num, '[0-9]+') AND prescreen_notes IS NULL
), lines AS (
    SELECT study, order_name, trial_num, coalesce(onset_ms, (
        SELECT min(onset_ms) FROM trial_orders WHERE study = o.study AND sound_stimulus = o.sound_stimulus
    ))::BIGINT AS noun_onset
    FROM trial_orders o
    QUALIFY row_number() OVER (PARTITION BY study, order_name, trial_num ORDER BY order_id, line_no) = 1
), onsets AS (
    SELECT *, coalesce(own, min(own) OVER (
        PARTITION BY study, l_image, r_image, target_side, target_image, condition_name)) AS coded_onset
    FROM coded LEFT JOIN lines USING (study, order_name, trial_num)
), cells AS (
    SELECT *,
        CASE WHEN name LIKE 'f%' THEN name[2:]::BIGINT
             ELSE round((name[2:]::BIGINT - 19) * 100 / 3)::BIGINT END AS t
    FROM (UNPIVOT onsets ON COLUMNS('^[xf][0-9]+$') INTO NAME name VALUE code)
)
SELECT sheet_id, line_no, t, coded_onset, noun_onset, t - (noun_onset - coded_onset) AS t_norm, code FROM cells
