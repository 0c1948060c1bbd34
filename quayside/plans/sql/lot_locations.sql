-- Internal locations holding each lot, joined in location id order.
WITH m AS (SELECT DISTINCT * FROM stock_move WHERE state = 'done' AND lot_id IS NOT NULL),
q AS (
  SELECT lot_id, location_id, max(location) AS location, sum(q) AS quantity FROM (
    SELECT lot_id, dest_location_id AS location_id, dest_location AS location, quantity AS q
    FROM m WHERE dest_usage = 'internal'
    UNION ALL
    SELECT lot_id, src_location_id, src_location, -quantity FROM m WHERE src_usage = 'internal') x
  GROUP BY lot_id, location_id
)
SELECT lot_id, string_agg(location, ', ' ORDER BY location_id) AS locations FROM q
WHERE quantity <> 0 GROUP BY lot_id
