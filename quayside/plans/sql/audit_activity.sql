-- Audit entries counted by user, model and UTC day.
WITH rules(model, method) AS (VALUES
  ('repair.order', 'create'), ('repair.order', 'write'), ('repair.order', 'unlink'),
  ('repair.tariff.line', 'create'), ('repair.tariff.line', 'write'), ('repair.tariff.line', 'unlink'),
  ('product.product', 'write'), ('repair.location', 'write'), ('res.partner', 'read'), ('res.partner', 'write')),
e AS (SELECT DISTINCT ON (c.id) c.* FROM call_log c JOIN rules r ON r.model = c.model AND r.method = c.method)
SELECT 'user' AS dimension, CAST(user_id AS VARCHAR) AS value, count(*) AS entries FROM e GROUP BY user_id
UNION ALL SELECT 'model', model, count(*) FROM e GROUP BY model
UNION ALL SELECT 'day', strftime(CAST(timezone('UTC', ts) AS DATE), '%Y-%m-%d'), count(*) FROM e
GROUP BY CAST(timezone('UTC', ts) AS DATE)
