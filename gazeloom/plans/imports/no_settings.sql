-- Settings for no study, so that every format keeps its own values.
SELECT '' AS study, 0 AS set_onset, 0 AS set_width, 0 AS set_height WHERE false
