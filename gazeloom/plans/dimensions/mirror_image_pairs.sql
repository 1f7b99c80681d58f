-- Picture pairs in both directions.
WITH counts AS (
    SELECT study,
        trim(regexp_replace(lower(if(target_side = 'left', left_image, right_image)), '[0-9]', '', 'g'), ' ') AS target,
        trim(regexp_replace(lower(if(target_side = 'left', right_image, left_image)), '[0-9]', '', 'g'), ' ') AS distractor,
        count(*) FILTER (target_side = 'left') AS n_left, count(*) FILTER (target_side = 'right') AS n_right
    FROM (SELECT DISTINCT * FROM trial_orders)
    WHERE target_side IN ('left', 'right') AND left_image IS NOT NULL AND right_image IS NOT NULL
    GROUP BY ALL
), swapped AS (
    SELECT study, counts.distractor AS target, counts.target AS distractor, n_left + n_right AS n FROM counts
)
SELECT study, target, distractor,
    coalesce(n_left, 0) AS n_left, coalesce(n_right, 0) AS n_right, coalesce(n, 0) AS n_swapped
FROM counts FULL JOIN swapped USING (study, target, distractor)
