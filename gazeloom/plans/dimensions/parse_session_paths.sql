-- Group, child and list number from the file paths.
WITH split AS (
    SELECT *, string_split(file_path, '/')[-2] AS group_name,
        string_split(regexp_replace(string_split(file_path, '/')[-1], '\.[^.]*$', ''), '_') AS tokens
    FROM lab_sessions
), spelled AS (
    SELECT *,
        array_to_string([if(regexp_full_match(p, '[0-9]'), '0' || p, p)
            FOR p IN string_split(replace(upper(trim(tokens[1], ' ')), '-', '_'), '_')], '_') AS file_subject,
        array_to_string([if(regexp_full_match(p, '[0-9]'), '0' || p, p)
            FOR p IN string_split(replace(upper(trim(lab_subject_id, ' ')), '-', '_'), '_')], '_') AS logged
    FROM split
)
SELECT session_id, group_name,
    try_cast(regexp_extract(group_name, '^([0-9]+) month', 1) AS DOUBLE) + 0.5 AS group_age, file_subject,
    try_cast(regexp_extract([t FOR t IN tokens[2:4] IF t ILIKE '%order%'][1], '[0-9]+') AS INT) AS order_no,
    file_subject = logged AS same_subject
FROM spelled
