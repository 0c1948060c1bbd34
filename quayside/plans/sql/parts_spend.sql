-- Stockable parts per (order, product) and an order total row.
WITH m AS (
  SELECT w.order_id, u.m.product_id AS product_id, u.m.quantity AS quantity,
         coalesce(u.m.actual_quantity, 0) AS actual
  FROM work_order w, unnest(w.materials) AS u(m)
), p AS (
  SELECT m.order_id, m.product_id, o.name || ' - ' || pr.name AS name,
         sum(m.quantity) AS planned_qty, sum(m.actual) AS actual_qty,
         round(sum(m.actual) * any_value(pr.standard_price), 2) AS cost
  FROM m JOIN product pr ON pr.id = m.product_id AND pr.type = 'product'
  LEFT JOIN repair_order o ON o.id = m.order_id
  GROUP BY m.order_id, m.product_id, o.name, pr.name
)
SELECT order_id, product_id, name, CAST(planned_qty AS DECIMAL(18,4)), CAST(actual_qty AS DECIMAL(18,4)),
       CAST(cost AS DECIMAL(18,2)) FROM p
UNION ALL
SELECT order_id, NULL, NULL, CAST(sum(planned_qty) AS DECIMAL(18,4)), CAST(sum(actual_qty) AS DECIMAL(18,4)),
       CAST(sum(cost) AS DECIMAL(18,2)) FROM p GROUP BY order_id
