-- Looks from samples whose slide is named in message rows, every 25 ms.
WITH settings AS ({{no_settings}}) FROM ({{message_looks}})
