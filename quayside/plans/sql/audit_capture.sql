-- Audit entries with their number of change lines.
WITH rules(model, method, log_type) AS (VALUES
  ('repair.order', 'create', 'full'), ('repair.order', 'write', 'full'), ('repair.order', 'unlink', 'full'),
  ('repair.tariff.line', 'create', 'fast'), ('repair.tariff.line', 'write', 'fast'),
  ('repair.tariff.line', 'unlink', 'fast'), ('product.product', 'write', 'full'),
  ('repair.location', 'write', 'full'), ('res.partner', 'read', 'full'), ('res.partner', 'write', 'full')),
c AS (SELECT DISTINCT ON (id) c.*, r.log_type FROM call_log c JOIN rules r ON r.model = c.model AND r.method = c.method),
skip(n) AS (VALUES ('id'), ('create_uid'), ('create_date'), ('write_uid'), ('write_date'), ('display_name'), ('__last_update')),
b AS (SELECT id, e.name, e.value FROM c, unnest(before) AS u(e)),
a AS (SELECT id, e.name, e.value FROM c, unnest(after) AS u(e)),
v AS (SELECT DISTINCT id, e.name FROM c, unnest(vals) AS u(e)),
lines AS (
  SELECT c.id FROM c JOIN a ON a.id = c.id JOIN b ON b.id = c.id AND b.name = a.name
  WHERE c.method = 'write' AND c.log_type = 'full' AND a.value IS DISTINCT FROM b.value AND a.name NOT IN (SELECT n FROM skip)
  UNION ALL
  SELECT c.id FROM c JOIN v ON v.id = c.id
  WHERE c.method IN ('write', 'create') AND c.log_type = 'fast' AND v.name NOT IN (SELECT n FROM skip)
  UNION ALL
  SELECT c.id FROM c JOIN a ON a.id = c.id
  WHERE c.method = 'create' AND c.log_type = 'full' AND a.name NOT IN (SELECT n FROM skip)
  UNION ALL
  SELECT c.id FROM c JOIN b ON b.id = c.id WHERE c.method = 'read' AND b.name NOT IN (SELECT n FROM skip)
), n AS (SELECT id, count(*) AS k FROM lines GROUP BY id)
SELECT c.id AS call_id, c.model, c.res_id, c.method, c.log_type, CAST(coalesce(n.k, 0) AS INTEGER) AS line_count
FROM c LEFT JOIN n ON n.id = c.id
