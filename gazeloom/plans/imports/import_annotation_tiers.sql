-- Looks from the primary coder's annotation tier, every 25 ms.
WITH settings AS ({{no_settings}}) FROM ({{tier_looks}})
