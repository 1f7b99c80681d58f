-- Looks from samples with look flags, every 25 ms.
WITH settings AS ({{no_settings}}) FROM ({{flag_looks}})
