-- Images that aren't a target, a distractor and listed at once.
WITH coded AS (
    FROM coding_sheets WHERE sub_num IS NOT NULL AND regexp_full_match(tr_num, '[0-9]+') AND target_side IN ('l', 'r')
), uses AS (
    SELECT study, if(target_side = 'l', l_image, r_image) AS image, 't' AS use FROM coded
    UNION SELECT study, if(target_side = 'l', r_image, l_image), 'd' FROM coded
    UNION SELECT study, unnest([left_image, right_image]), 'o' FROM trial_orders
        WHERE study IN (SELECT study FROM coded)
)
SELECT study, image, bool_or(use = 't') AS as_target, bool_or(use = 'd') AS as_distractor, bool_or(use = 'o') AS listed
FROM uses WHERE image IS NOT NULL GROUP BY study, image HAVING count(*) < 3
