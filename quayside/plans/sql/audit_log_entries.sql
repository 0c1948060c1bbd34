-- One entry per distinct call whose model rule logs its method.
WITH rules(model, method, log_type) AS (VALUES
  ('repair.order', 'create', 'full'), ('repair.order', 'write', 'full'), ('repair.order', 'unlink', 'full'),
  ('repair.tariff.line', 'create', 'fast'), ('repair.tariff.line', 'write', 'fast'),
  ('repair.tariff.line', 'unlink', 'fast'), ('product.product', 'write', 'full'),
  ('repair.location', 'write', 'full'), ('res.partner', 'read', 'full'), ('res.partner', 'write', 'full')),
c AS (SELECT DISTINCT ON (id) * FROM call_log)
SELECT c.id AS call_id, c.ts AS create_date, c.model, c.res_id, c.res_name AS name, c.method, c.user_id,
       c.session_key, c.request_id, r.log_type
FROM c JOIN rules r ON r.model = c.model AND r.method = c.method
