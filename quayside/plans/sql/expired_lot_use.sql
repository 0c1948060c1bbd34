-- Repairs that used material from a lot after its latest use date.
WITH m AS (SELECT DISTINCT * FROM stock_move WHERE state = 'done' AND lot_id IS NOT NULL),
l AS (SELECT lot_id, max(lot_use_date) AS use_date FROM m GROUP BY lot_id),
u AS (
  SELECT w.order_id, m.lot_id, min(m.product_id) AS product_id, sum(m.quantity) AS quantity, l.use_date, max(m.date) AS last_used
  FROM m JOIN l ON l.lot_id = m.lot_id LEFT JOIN work_order w ON w.id = m.work_order_id
  WHERE m.dest_usage = 'production' AND m.date > l.use_date
  GROUP BY w.order_id, m.lot_id, l.use_date
)
SELECT u.order_id, u.lot_id, u.product_id, o.container_label, o.partner_id, CAST(u.quantity AS DECIMAL(28,4)), u.use_date,
       u.last_used, CAST(datesub('day', u.use_date, u.last_used) AS INT)
FROM u LEFT JOIN repair_order o ON o.id = u.order_id
