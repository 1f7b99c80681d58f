-- Accuracy over time for each pairing of familiar and novel pictures.
WITH shares AS (
    SELECT dataset_id, target_novelty, distractor_novelty, t_norm, administration_id, avg(score) AS share
    FROM ({{denormalize_timepoints}})
    WHERE t_norm IS NOT NULL AND score IS NOT NULL
        AND target_novelty IN ('familiar', 'novel') AND distractor_novelty IN ('familiar', 'novel')
    GROUP BY ALL
)
SELECT dataset_id, target_novelty, distractor_novelty, t_norm, count(*) AS n, avg(share) AS accuracy,
    stddev_samp(share) AS sd_accuracy, stddev_samp(share) / sqrt(count(*)) AS se_accuracy
FROM shares GROUP BY ALL
