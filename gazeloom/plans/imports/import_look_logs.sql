-- Looks from frame logs, every 25 ms.
WITH settings AS ({{no_settings}}) FROM ({{log_looks}})
