-- Looks from samples whose slide is named in message rows, every 25 ms, under the relation settings.
WITH kept AS (
    SELECT DISTINCT t.* EXCLUDE (stimulus), order_id, coalesce(set_width, 1680) AS width
    FROM tracker_samples t JOIN lab_sessions USING (session_id) LEFT JOIN settings USING (study)
    WHERE family = 'messages' AND exclude_flag = 0 AND time_us IS NOT NULL
), messages AS (
    SELECT session_id, time_us, CASE WHEN l_por_x LIKE '# Message: %' THEN l_por_x[12:] END AS stimulus
    FROM kept WHERE row_type = 'MSG'
    QUALIFY row_number() OVER (PARTITION BY session_id, time_us ORDER BY line_no DESC) = 1
), named AS MATERIALIZED (
    SELECT s.*, m.stimulus
    FROM (FROM kept WHERE row_type = 'SMP') s
    ASOF JOIN messages m ON s.session_id = m.session_id AND s.time_us > m.time_us
), changes AS (
    SELECT *, stimulus IS DISTINCT FROM lag(stimulus) OVER (PARTITION BY session_id ORDER BY time_us, line_no) AS changed,
        (try_cast(l_por_x AS DOUBLE) + r_por_x) / 2 AS mean_x
    FROM named WHERE contains(stimulus, '.')
), runs AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY session_id ORDER BY time_us, line_no) AS run FROM changes
), lines AS (
    SELECT order_id, stimulus, onset_ms, condition_name FROM trial_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, stimulus ORDER BY line_no) = 1
), timed AS (
    SELECT *, dense_rank() OVER (PARTITION BY session_id ORDER BY run)::INT AS trial_order,
        time_us - min(time_us) OVER (PARTITION BY session_id, run) - onset_ms::BIGINT * 1000 AS t,
        if(contains(stimulus, 'itemL') = coalesce(condition_name = 'positive', false), 'left', 'right') AS target_side,
        CASE WHEN mean_x BETWEEN 1 AND width THEN mean_x END AS x
    FROM runs JOIN lines USING (order_id, stimulus)
    WHERE onset_ms IS NOT NULL AND contains(stimulus, 'item') AND NOT regexp_matches(stimulus, 'practice|pos|neg')
), samples AS (
    SELECT * FROM timed QUALIFY row_number() OVER (PARTITION BY session_id, trial_order, t ORDER BY line_no) = 1
), grid AS (
    SELECT session_id, trial_order,
        25000 * unnest(generate_series(ceil(min(t) / 25000)::BIGINT, floor(max(t) / 25000)::BIGINT)) AS t
    FROM samples GROUP BY session_id, trial_order
)
SELECT session_id, trial_order, grid.t // 1000 AS t_norm, stimulus, target_side, x,
    if(target_side = 'left', width - x, x) > width / 2 + 200 AS on_target
FROM grid ASOF JOIN samples USING (session_id, trial_order, t)
