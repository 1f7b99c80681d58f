-- Looks from hand-coded sheets, every 25 ms.
WITH kept AS (
    SELECT DISTINCT * FROM coding_sheets
    WHERE sub_num IS NOT NULL AND regexp_full_match(tr_num, '[0-9]+') AND prescreen_notes IS NULL
), takes AS (
    SELECT *, row_number() OVER (
        PARTITION BY study, sub_num, months, order_name, tr_num::BIGINT
        ORDER BY sheet_id, line_no) AS take
    FROM kept
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY study, sub_num, months, order_name, take ORDER BY tr_num::BIGINT) AS trial_order
    FROM takes
), cells AS (
    SELECT sheet_id, line_no, study, code,
        CASE WHEN name LIKE 'f%' THEN name[2:]::BIGINT
             ELSE round((name[2:]::BIGINT - 19) * 100 / 3)::BIGINT END AS t
    FROM (UNPIVOT kept ON COLUMNS('^[xf][0-9]+$') INTO NAME name VALUE code)
), frames AS (
    SELECT DISTINCT study, t FROM cells WHERE t <= 3833
), grid AS (
    SELECT study, 25 * unnest(generate_series(ceil(min(t) / 25)::BIGINT, floor(max(t) / 25)::BIGINT)) AS t_norm
    FROM frames GROUP BY study
), served AS (
    SELECT g.study, g.t_norm, f.t FROM grid g ASOF JOIN frames f ON g.study = f.study AND g.t_norm >= f.t
)
SELECT n.sheet_id, n.line_no, s.t_norm, n.study, sub_num, months, order_name,
    take::INT AS take, trial_order::INT AS trial_order,
    CASE n.target_side WHEN 'l' THEN 'right' WHEN 'r' THEN 'left' END AS target_side,
    CASE WHEN n.target_side = 'l' THEN l_image ELSE r_image END AS target_image,
    CASE WHEN n.target_side = 'l' THEN r_image ELSE l_image END AS distractor_image,
    CASE WHEN code = '1' THEN 'target' WHEN code = '0' THEN 'distractor'
         WHEN code IN ('.5', '0.5') THEN 'other' ELSE 'missing' END AS aoi
FROM numbered n
JOIN served s ON s.study = n.study
LEFT JOIN cells c ON c.sheet_id = n.sheet_id AND c.line_no = n.line_no AND c.t = s.t
