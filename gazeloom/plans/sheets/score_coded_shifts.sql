-- The first shift away from the centre in each coded trial.
WITH coded AS (
    SELECT DISTINCT * FROM coding_sheets
    WHERE sub_num IS NOT NULL AND regexp_full_match(tr_num, '[0-9]+') AND prescreen_notes IS NULL
), frames AS (
    SELECT sheet_id, line_no, name[2:]::BIGINT AS t, if(code = '.5', '0.5', code) AS look
    FROM (FROM coded WHERE response = 'D') UNPIVOT INCLUDE NULLS (code FOR name IN (COLUMNS('^f[0-9]+$')))
    QUALIFY bool_and(code IS NOT NULL) OVER (PARTITION BY sheet_id, line_no ORDER BY t)
), shifting AS (
    SELECT *, lag(look) OVER trial AS before, lead(look) OVER trial AS after, bool_or(look = '0.5') OVER trial AS centred
    FROM frames WINDOW trial AS (PARTITION BY sheet_id, line_no ORDER BY t) QUALIFY look = '.'
), deciding AS (
    SELECT sheet_id, line_no, min(t) AS decided, arg_min(after, t) AS landing
    FROM shifting WHERE centred AND after IN ('1', '0', '0.5') GROUP BY sheet_id, line_no
)
SELECT sheet_id, line_no,
    CASE WHEN response IS DISTINCT FROM 'D' THEN 'off_center' WHEN landing = '1' THEN 'C_T'
         WHEN landing = '0' THEN 'C_D' WHEN landing = '0.5' THEN 'C_C' ELSE 'no_shift' END AS shift_type,
    max(t) FILTER (before = '0.5' AND (decided IS NULL OR t <= decided)) AS rt
FROM coded LEFT JOIN deciding USING (sheet_id, line_no) LEFT JOIN shifting USING (sheet_id, line_no)
GROUP BY ALL
