-- Accuracy curves of every imported dataset, and of all together.
WITH catalog AS (
    SELECT *, row_number() OVER (ORDER BY study, family) - 1 AS dataset_id
    FROM (SELECT study, family FROM lab_sessions UNION SELECT study, 'sheet' FROM coding_sheets)
), session_looks AS (
    SELECT session_id, t_norm, aoi FROM ({{import_tracker_samples}})
    UNION ALL SELECT session_id, t_norm, CASE on_target WHEN true THEN 'target' WHEN false THEN 'distractor' END
        FROM ({{import_message_samples}})
    UNION ALL SELECT session_id, t_norm, aoi FROM ({{import_look_logs}})
    UNION ALL SELECT session_id, t_norm, aoi FROM ({{import_annotation_tiers}})
    UNION ALL SELECT session_id, t_norm, aoi FROM ({{import_flagged_gaze}})
    UNION ALL SELECT session_id, t_norm, aoi FROM ({{import_gaze_hits}})
    UNION ALL SELECT session_id, t_norm, aoi FROM ({{import_labelled_gaze}})
    UNION ALL SELECT session_id, t_norm, aoi FROM ({{import_step_codes}})
), looks AS (
    SELECT study, family, [session_id::VARCHAR] AS visit, t_norm, aoi
    FROM session_looks JOIN lab_sessions USING (session_id)
    UNION ALL
    SELECT study, 'sheet', [sub_num, months, order_name, take::VARCHAR], t_norm, aoi FROM ({{import_coding_sheets}})
), shares AS MATERIALIZED (
    SELECT dataset_id, dense_rank() OVER (ORDER BY dataset_id, visit) AS visit_no, t_norm,
        avg(CASE aoi WHEN 'target' THEN 1 WHEN 'distractor' THEN 0 END) AS share
    FROM looks JOIN catalog USING (study, family) GROUP BY dataset_id, visit, t_norm
), scoped AS (
    SELECT * FROM shares UNION ALL SELECT -1, visit_no, t_norm, share FROM shares
), sizes AS (
    SELECT dataset_id, count(DISTINCT visit_no) AS n_administrations FROM scoped GROUP BY dataset_id
), curves AS (
    SELECT dataset_id, t_norm, count(share) AS n, avg(share) AS accuracy, stddev_samp(share) AS deviation
    FROM scoped GROUP BY dataset_id, t_norm
)
SELECT nullif(dataset_id, -1) AS dataset_id, t_norm, study, family, n, n_administrations, accuracy,
    deviation / sqrt(n) AS se_accuracy
FROM curves JOIN sizes USING (dataset_id) LEFT JOIN catalog USING (dataset_id) WHERE 3 * n > n_administrations
