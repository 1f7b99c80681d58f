-- Spoken words, filled from the dictionary that the lists imply.
WITH lines AS (
    SELECT DISTINCT order_id, line_no, study, word_language,
        lower(target_word) AS given_target, lower(distractor_word) AS given_distractor,
        trim(regexp_replace(lower(if(target_side = 'left', left_image, right_image)), '[0-9]', '', 'g'), ' ') AS target_object,
        trim(regexp_replace(lower(if(target_side = 'left', right_image, left_image)), '[0-9]', '', 'g'), ' ') AS distractor_object
    FROM trial_orders WHERE target_side IN ('left', 'right')
), dictionary AS (
    SELECT study, object, min(word) AS word
    FROM (SELECT study, target_object AS object, given_target AS word FROM lines
          UNION SELECT study, distractor_object, given_distractor FROM lines)
    WHERE object <> word GROUP BY study, object
)
SELECT order_id, line_no, target_object, distractor_object,
    coalesce(given_target, CASE WHEN word_language = 'eng' THEN target_object
        WHEN word_language <> 'eng' THEN t.word END) AS target_word,
    coalesce(given_distractor, CASE WHEN word_language = 'eng' THEN distractor_object
        WHEN word_language <> 'eng' THEN d.word END) AS distractor_word,
    (given_target IS NULL AND target_word IS NOT NULL)::INT
        + (given_distractor IS NULL AND distractor_word IS NOT NULL)::INT AS n_filled
FROM lines l
LEFT JOIN dictionary t ON t.study = l.study AND t.object = target_object
LEFT JOIN dictionary d ON d.study = l.study AND d.object = distractor_object
