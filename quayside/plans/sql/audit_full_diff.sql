-- Changed fields of logged full-mode writes.
WITH c AS (SELECT DISTINCT ON (id) * FROM call_log
           WHERE method = 'write' AND model IN ('repair.order', 'product.product', 'repair.location', 'res.partner')),
b AS (SELECT id, e.name, e.value FROM c, unnest(before) AS u(e)),
a AS (SELECT id, e.name, e.value FROM c, unnest(after) AS u(e))
SELECT a.id AS call_id, a.name AS field_name, b.value AS old_value, a.value AS new_value
FROM a JOIN b ON a.id = b.id AND a.name = b.name
WHERE a.value IS DISTINCT FROM b.value
  AND a.name NOT IN ('id', 'create_uid', 'create_date', 'write_uid', 'write_date', 'display_name', '__last_update')
