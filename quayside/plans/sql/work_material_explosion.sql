-- Materials of new work orders, unscaled by quantity.
WITH a AS (
  SELECT order_id, count(*) AS n, bool_or(len(coalesce(tax_ids, []::BIGINT[])) = 0) AS any_empty,
         count(DISTINCT t) AS n_tax
  FROM (SELECT order_id, tax_ids, unnest(CASE WHEN len(tax_ids) = 0 THEN [NULL] ELSE tax_ids END) AS t
        FROM estimate WHERE approved) x GROUP BY order_id
), ok AS (
  SELECT o.id FROM repair_order o JOIN a ON a.order_id = o.id
  WHERE o.state = 'submitted' AND NOT a.any_empty AND a.n_tax <= 1 AND a.n > 0
)
SELECT e.id AS estimate_id, u.m.id AS material_id, u.m.product_id, u.m.quantity, u.m.quantity AS actual_quantity,
       u.m.uom_id
FROM estimate e JOIN tariff_line t ON t.id = e.tariff_line_id, unnest(t.materials) AS u(m)
WHERE e.approved AND e.order_id IN (SELECT id FROM ok)
