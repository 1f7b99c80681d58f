-- Accuracy over time in the tracker studies, each included session counting once.
WITH lines AS (
    SELECT order_id, stimulus, condition_name FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, stimulus ORDER BY line_no) = 1
), shares AS (
    SELECT study, condition_name, t_norm, session_id, avg((aoi = 'target')::INT) AS share
    FROM ({{../imports/import_tracker_samples}})
    JOIN lab_sessions USING (session_id) JOIN lines USING (order_id, stimulus)
    WHERE exclude_flag = 0 AND aoi IN ('target', 'distractor') GROUP BY ALL
)
SELECT study, condition_name, t_norm, count(*) AS n, avg(share) AS accuracy,
    stddev_samp(share) AS sd_accuracy, stddev_samp(share) / sqrt(count(*)) AS se_accuracy
FROM shares GROUP BY ALL
