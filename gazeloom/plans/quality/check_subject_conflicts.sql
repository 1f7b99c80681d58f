-- Children with two sexes or a repeated trial.
WITH coded AS (
    SELECT *, (months, order_name, tr_num::BIGINT) AS trial,
        count(*) OVER (PARTITION BY study, sub_num, months, order_name, tr_num::BIGINT) AS n
    FROM (SELECT DISTINCT * FROM coding_sheets WHERE sub_num IS NOT NULL AND regexp_full_match(tr_num, '[0-9]+'))
)
SELECT study, sub_num, coalesce(string_agg(DISTINCT sex, ',' ORDER BY sex), '') AS sexes,
    count(DISTINCT (months, order_name)) AS n_administrations,
    count(DISTINCT trial) FILTER (n > 1) AS n_repeated_trials
FROM coded GROUP BY study, sub_num HAVING count(DISTINCT sex) > 1 OR n_repeated_trials > 0
