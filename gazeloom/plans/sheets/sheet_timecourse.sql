-- Each study's accuracy over time, from its sheets.
WITH cells AS (
    SELECT *,
        CASE WHEN name LIKE 'f%' THEN name[2:]::BIGINT
             ELSE round((name[2:]::BIGINT - 19) * 100 / 3)::BIGINT END AS t
    FROM (SELECT DISTINCT * FROM coding_sheets
          WHERE sub_num IS NOT NULL AND regexp_full_match(tr_num, '[0-9]+') AND prescreen_notes IS NULL)
    UNPIVOT INCLUDE NULLS (code FOR name IN (COLUMNS('^[xf][0-9]+$')))
), served AS (
    SELECT t_norm, (SELECT max(t) FROM (SELECT DISTINCT t FROM cells) WHERE t <= t_norm) AS t
    FROM generate_series(-600, 3825, 25) grid(t_norm)
), shares AS (
    SELECT study, t_norm, avg((code = '1')::INT) AS share
    FROM cells JOIN served USING (t) WHERE code IN ('0', '1') GROUP BY study, sub_num, months, order_name, t_norm
)
SELECT study, t_norm, count(*) AS n, avg(share) AS accuracy, stddev_samp(share) / sqrt(count(*)) AS se_accuracy
FROM shares GROUP BY study, t_norm
