-- The primary coder's codes against the other coders'.
WITH lines AS (
    SELECT i.*, study, primary_coder FROM look_intervals i JOIN lab_sessions USING (session_id) WHERE family = 'tiers'
), pairs AS (
    SELECT DISTINCT session_id, tier AS other FROM lines WHERE starts_with(tier, 'coder_') AND tier <> primary_coder
), points AS (
    SELECT *, coalesce(replace(code, ' ', ''), 'missing') AS clean,
        unnest(range(ceil(start_pos / 40)::BIGINT * 40, end_pos, 40)) AS point
    FROM lines
), compared AS (
    SELECT study, session_id,
        coalesce(arg_min(clean, line_no) FILTER (tier = primary_coder), 'missing') AS primary_code,
        coalesce(arg_min(clean, line_no) FILTER (tier = other), 'missing') AS other_code
    FROM pairs JOIN points USING (session_id) WHERE tier IN (primary_coder, other)
    GROUP BY study, session_id, other, point
)
SELECT study, primary_code, other_code, count(*) AS n_points, count(DISTINCT session_id) AS n_sessions
FROM compared GROUP BY ALL
