-- Quants of lots expiring within 30 days after 2025-01-01 whose total stock is positive.
WITH m AS (SELECT DISTINCT * FROM stock_move WHERE state = 'done' AND lot_id IS NOT NULL),
q AS (
  SELECT lot_id, location_id, max(location) AS location, sum(q) AS quantity FROM (
    SELECT lot_id, dest_location_id AS location_id, dest_location AS location, quantity AS q
    FROM m WHERE dest_usage = 'internal'
    UNION ALL
    SELECT lot_id, src_location_id, src_location, -quantity FROM m WHERE src_usage = 'internal') x
  GROUP BY lot_id, location_id
), lots AS (
  SELECT lot_id, max(lot_name) AS lot_name, max(product_id) AS product_id, max(lot_use_date) AS use_date
  FROM m GROUP BY lot_id
), ok AS (
  SELECT l.* FROM lots l JOIN (SELECT lot_id, sum(quantity) AS s FROM q GROUP BY lot_id) t ON t.lot_id = l.lot_id
  WHERE t.s > 0 AND l.use_date > TIMESTAMP '2025-01-01' AND l.use_date < TIMESTAMP '2025-01-01' + INTERVAL 30 DAY
)
SELECT q.lot_id, ok.lot_name, ok.product_id, p.default_code, p.category, q.location_id, q.location,
       CAST(q.quantity AS DECIMAL(28,4)), ok.use_date
FROM q JOIN ok ON ok.lot_id = q.lot_id LEFT JOIN product p ON p.id = ok.product_id
