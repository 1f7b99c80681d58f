-- The label and novelty of each listed trial's target and distractor.
WITH entries AS (
    SELECT study, trim(regexp_replace(lower(picture.image), '[0-9]', '', 'g'), ' ') AS object,
        picture.english_label AS label,
        CASE WHEN lower(trim(picture.novelty, ' ')) IN ('familiar', 'novel') THEN lower(trim(picture.novelty, ' ')) END AS stated
    FROM (SELECT study, unnest(pictures) AS picture, unnest(range(len(pictures))) AS entry_no
          FROM ({{../../sources/last_settings}}))
    QUALIFY row_number() OVER (PARTITION BY study, object ORDER BY entry_no DESC) = 1
), shown AS (
    SELECT DISTINCT order_id, line_no, study, target_side = side AS is_target,
        nullif(trim(regexp_replace(lower(if(side = 'left', left_image, right_image)), '[0-9]', '', 'g'), ' '), '') AS object
    FROM trial_orders, (VALUES ('left'), ('right')) sides (side) WHERE target_side IN ('left', 'right')
), described AS (
    SELECT *, (stated IS NULL AND object IS NOT NULL)::INT AS inferred,
        coalesce(stated, CASE contains(object, 'novel') WHEN true THEN 'novel' WHEN false THEN 'familiar' END) AS novelty
    FROM shown LEFT JOIN entries USING (study, object)
)
SELECT order_id, line_no, study, t.object AS target_object, t.label AS target_label, t.novelty AS target_novelty,
    d.object AS distractor_object, d.label AS distractor_label, d.novelty AS distractor_novelty,
    t.inferred + d.inferred AS n_inferred
FROM described t JOIN described d USING (order_id, line_no, study) WHERE t.is_target AND NOT d.is_target
