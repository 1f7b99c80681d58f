-- How a join of sheet trials to their lists would change the row count.
WITH matched AS (
    SELECT s.study, count(o.order_id) AS n
    FROM (SELECT DISTINCT * FROM coding_sheets WHERE sub_num IS NOT NULL AND regexp_full_match(tr_num, '[0-9]+')) s
    LEFT JOIN (SELECT DISTINCT * FROM trial_orders) o
        ON o.study = s.study AND o.order_name = s.order_name AND o.trial_num = try_cast(s.tr_num AS BIGINT)
    GROUP BY s.study, s.sheet_id, s.line_no
)
SELECT study, count(*) AS n_before, sum(greatest(n, 1))::BIGINT AS n_after,
    count(*) FILTER (n = 0) AS n_unmatched, count(*) FILTER (n > 1) AS n_multiplied, n_before = n_after AS safe
FROM matched GROUP BY study
