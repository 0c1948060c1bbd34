-- What finishing all items does to each order in progress, or the first reason against it.
WITH i AS (
  SELECT w.*, w.state IN ('new', 'assigned') AS starts,
         NOT EXISTS (SELECT 1 FROM stock_move s WHERE s.work_order_id = w.id AND s.src_usage = 'production') AS unmoved
  FROM work_order w JOIN repair_order o ON o.id = w.order_id AND o.state = 'in_progress'
  WHERE w.state IN ('new', 'assigned', 'in_progress')
), m AS (
  SELECT order_id, starts, unnest(materials, recursive := true) FROM (SELECT order_id, starts, materials FROM i)
), faults AS (
  SELECT m.order_id, coalesce(bool_or(starts AND src_location_id IS NULL), false) AS unplaced,
         bool_or(p.type = 'product' AND coalesce(actual_quantity, 0) <= 0) AS unused
  FROM m LEFT JOIN product p ON p.id = m.product_id GROUP BY m.order_id
), t AS (
  SELECT order_id, count(*) FILTER (WHERE starts) AS started, count(*) AS finished, count(*) FILTER (WHERE starts AND unmoved) AS moved,
         arg_min(mechanic1_id, id) FILTER (WHERE mechanic1_id IS NOT NULL) AS mechanic
  FROM i GROUP BY order_id
), r AS (
  SELECT t.*, o.qc_staff_id AS own, CASE
    WHEN NOT EXISTS (SELECT 1 FROM operation_type x WHERE x.warehouse_id = o.warehouse_id AND return_repair
                     AND src_usage = 'production' AND dest_usage = 'internal') THEN 'no return operation'
    WHEN NOT EXISTS (SELECT 1 FROM operation_type x WHERE x.warehouse_id = o.warehouse_id AND repair
                     AND src_usage = 'internal' AND dest_usage = 'production') THEN 'no issue operation'
    WHEN unplaced THEN 'missing source location' WHEN unused THEN 'zero actual quantity' END AS reason,
    EXISTS (SELECT 1 FROM work_order w WHERE w.order_id = t.order_id AND w.state = 'rework' AND w.qc_status IS NULL) AS unchecked
  FROM t JOIN repair_order o ON o.id = t.order_id LEFT JOIN faults f ON f.order_id = t.order_id
)
SELECT order_id, reason, CAST(if(reason IS NULL, started, 0) AS INT), CAST(if(reason IS NULL, finished, 0) AS INT),
       CAST(if(reason IS NULL, moved, 0) AS INT), if(reason IS NULL, coalesce(own, mechanic), own),
       if(reason IS NULL AND NOT unchecked AND coalesce(own, mechanic) IS NOT NULL, 'to_review', 'in_progress')
FROM r
