-- Positions on the screen, counted in cells of 40 pixels.
WITH cells AS (
    SELECT a.dataset_id, aoi_region_set_id, floor(x / 40)::BIGINT * 40 AS cell_x, floor(y / 40)::BIGINT * 40 AS cell_y,
        count(*) AS n_positions, count(DISTINCT administration_id) AS n_administrations
    FROM xy_timepoints JOIN administrations a USING (administration_id)
    LEFT JOIN trials USING (trial_id) LEFT JOIN trial_types USING (trial_type_id)
    WHERE x >= 0 AND x < monitor_size_x AND y >= 0 AND y < monitor_size_y AND NOT isnan(monitor_size_x + monitor_size_y)
    GROUP BY ALL
)
SELECT *, n_positions / sum(n_positions) OVER (PARTITION BY dataset_id, aoi_region_set_id) AS share FROM cells
