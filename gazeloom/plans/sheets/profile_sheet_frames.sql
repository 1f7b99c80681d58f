-- How full each frame column is.
WITH cells AS (
    SELECT *,
        CASE WHEN name LIKE 'f%' THEN name[2:]::BIGINT
             ELSE round((name[2:]::BIGINT - 19) * 100 / 3)::BIGINT END AS t
    FROM (SELECT DISTINCT * FROM coding_sheets WHERE sub_num <> 'Sub Num')
    UNPIVOT INCLUDE NULLS (code FOR name IN (COLUMNS('^[xf][0-9]+$')))
)
SELECT study, name AS column_name, t, count(code) AS n_values, avg((code IS NULL)::INT) AS null_ratio,
    count(code) <= 5 AS sparse, max(count(code)) OVER (PARTITION BY study ORDER BY t DESC) = 0 AS truncated
FROM cells GROUP BY study, name, t
