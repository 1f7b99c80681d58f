-- What each dataset holds once all studies are imported.
WITH looks AS (
    SELECT session_id FROM ({{import_tracker_samples}})
    UNION ALL SELECT session_id FROM ({{import_message_samples}})
    UNION ALL SELECT session_id FROM ({{import_look_logs}})
    UNION ALL SELECT session_id FROM ({{import_annotation_tiers}})
    UNION ALL SELECT session_id FROM ({{import_flagged_gaze}})
    UNION ALL SELECT session_id FROM ({{import_gaze_hits}})
    UNION ALL SELECT session_id FROM ({{import_labelled_gaze}})
    UNION ALL SELECT session_id FROM ({{import_step_codes}})
), counts AS (
    SELECT study, family, n
    FROM lab_sessions LEFT JOIN (SELECT session_id, count(*) AS n FROM looks GROUP BY ALL) USING (session_id)
    UNION ALL
    SELECT study, 'sheet', n
    FROM (SELECT DISTINCT study, sheet_id FROM coding_sheets)
    LEFT JOIN (SELECT study, sheet_id, count(*) AS n FROM ({{import_coding_sheets}}) GROUP BY ALL)
        USING (study, sheet_id)
)
SELECT study, family, row_number() OVER (ORDER BY study, family) - 1 AS dataset_id,
    count(*) AS n_sources, count(n) AS n_imported, coalesce(sum(n), 0)::BIGINT AS n_timepoints
FROM counts GROUP BY study, family
