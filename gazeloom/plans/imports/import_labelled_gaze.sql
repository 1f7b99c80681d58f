-- Looks from labelled samples in screen shares, every 25 ms.
WITH settings AS ({{no_settings}}) FROM ({{label_looks}})
