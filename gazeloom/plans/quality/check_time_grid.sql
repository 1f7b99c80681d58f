-- Trials without exactly one row every 25 ms.
SELECT administration_id, trial_id, count(*) - count(t_norm) AS n_null,
    count(*) FILTER (t_norm % 25 <> 0) AS n_off_grid, count(t_norm) - count(DISTINCT t_norm) AS n_repeated,
    coalesce(floor(max(t_norm) / 25) - ceil(min(t_norm) / 25) + 1
        - count(DISTINCT t_norm) FILTER (t_norm % 25 = 0), 0)::BIGINT AS n_skipped
FROM aoi_timepoints WHERE administration_id IS NOT NULL AND trial_id IS NOT NULL
GROUP BY administration_id, trial_id HAVING n_null + n_off_grid + n_repeated + n_skipped > 0
