-- Single-sided lines of logged creates (after or vals) and reads (before).
WITH c AS (SELECT DISTINCT ON (id) * FROM call_log),
x AS (
  SELECT id, e.name, NULL AS old_value, e.value AS new_value FROM c, unnest(after) AS u(e)
  WHERE method = 'create' AND model = 'repair.order'
  UNION ALL
  SELECT id, e.name, NULL, e.value FROM c, unnest(vals) AS u(e)
  WHERE method = 'create' AND model = 'repair.tariff.line'
  UNION ALL
  SELECT id, e.name, e.value, NULL FROM c, unnest(before) AS u(e)
  WHERE method = 'read' AND model = 'res.partner')
SELECT id AS call_id, name AS field_name, CAST(old_value AS VARCHAR), CAST(new_value AS VARCHAR) FROM x
WHERE name NOT IN ('id', 'create_uid', 'create_date', 'write_uid', 'write_date', 'display_name', '__last_update')
