-- Each study's images.
WITH lines AS (
    SELECT DISTINCT * FROM trial_orders
), shown AS (
    SELECT study, lower(trim(left_image, ' ')) AS name, 'left' AS side FROM lines
    UNION ALL SELECT study, lower(trim(right_image, ' ')), 'right' FROM lines
)
SELECT study, name AS lab_stimulus_id, row_number() OVER (PARTITION BY study ORDER BY name) - 1 AS stimulus_id,
    trim(regexp_replace(name, '[0-9]', '', 'g'), ' ') AS stimulus_label,
    'images/' || name || '.png' AS stimulus_image_path,
    count(*) FILTER (side = 'left') AS n_left, count(*) FILTER (side = 'right') AS n_right
FROM shown WHERE name <> '' GROUP BY study, name
