-- Expiring-stock rows per run day of December 2024, with the addressees.
WITH m AS (SELECT DISTINCT * FROM stock_move WHERE state = 'done' AND lot_id IS NOT NULL),
q AS (
  SELECT lot_id, location_id, sum(q) AS quantity FROM (
    SELECT lot_id, dest_location_id AS location_id, quantity AS q FROM m WHERE dest_usage = 'internal'
    UNION ALL SELECT lot_id, src_location_id, -quantity FROM m WHERE src_usage = 'internal') x
  GROUP BY lot_id, location_id
), lots AS (
  SELECT l.lot_id, l.use_date, t.s, t.n FROM (SELECT lot_id, max(lot_use_date) AS use_date FROM m GROUP BY lot_id) l
  JOIN (SELECT lot_id, sum(quantity) AS s, count(*) AS n FROM q GROUP BY lot_id) t ON t.lot_id = l.lot_id
), days AS (SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d))
SELECT days.run_date, 'stores@depot.example,quality@depot.example' AS recipients,
       CAST(coalesce(sum(lots.n), 0) AS BIGINT) AS rows
FROM days LEFT JOIN lots ON lots.s > 0 AND lots.use_date > CAST(days.run_date AS TIMESTAMP)
  AND lots.use_date < CAST(days.run_date AS TIMESTAMP) + INTERVAL 30 DAY
GROUP BY days.run_date
