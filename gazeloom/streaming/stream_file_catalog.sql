-- The catalogue once everything has arrived.
SELECT file_path, file_id, study, kind, octet_length(content) AS n_bytes, sha256(content) AS sha256,
    count(*) OVER (PARTITION BY file_path) AS n_uploads,
    count(DISTINCT content) OVER (PARTITION BY file_path) AS n_contents
FROM lab_files
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) = 1
