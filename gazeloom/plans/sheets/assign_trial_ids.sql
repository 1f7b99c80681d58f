-- Stimulus, trial type and trial ids by first appearance.
WITH coded AS (
    SELECT DISTINCT sheet_id, line_no, [sheet_id, line_no] AS place, study, condition_name, tr_num::BIGINT AS num,
        CASE target_side WHEN 'l' THEN 'right' WHEN 'r' THEN 'left' END AS side,
        if(target_side = 'l', l_image, r_image) AS target, if(target_side = 'l', r_image, l_image) AS distractor
    FROM coding_sheets WHERE sub_num IS NOT NULL AND regexp_full_match(tr_num, '[0-9]+') AND prescreen_notes IS NULL
), images AS (
    SELECT study, target AS image, row_number() OVER (PARTITION BY study ORDER BY min(place)) - 1 AS id
    FROM coded WHERE target IS NOT NULL GROUP BY study, target
), seen AS (
    SELECT c.*, t.id AS target_id, d.id AS distractor_id,
        min(place) OVER (PARTITION BY c.study, t.id, d.id, side, condition_name) AS type_place,
        min(place) OVER (PARTITION BY c.study, t.id, d.id, side, condition_name, num) AS trial_place
    FROM coded c
    LEFT JOIN images t ON t.study = c.study AND t.image = target
    LEFT JOIN images d ON d.study = c.study AND d.image = distractor
)
SELECT sheet_id, line_no, study, side AS target_side, target_id, distractor_id,
    dense_rank() OVER (PARTITION BY study ORDER BY type_place) - 1 AS trial_type_id,
    dense_rank() OVER (PARTITION BY study ORDER BY trial_place) - 1 AS trial_id
FROM seen
