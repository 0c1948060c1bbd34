-- Hours, work orders, pickings and photos per repair order.
WITH h AS (
  SELECT order_id,
         sum(CASE WHEN state = 'done' AND qc_status = 'passed' THEN
               CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL
                    THEN date_diff('microsecond', start_time, end_time) / 3600000000.0 + rework_time ELSE 0.0 END
             END) AS repair_hours,
         count(*) AS work_orders
  FROM work_order GROUP BY order_id
), p AS (
  SELECT w.order_id,
         count(DISTINCT CASE WHEN m.dest_usage = 'production' THEN m.picking_id END) AS issue_pickings,
         count(DISTINCT CASE WHEN m.src_usage = 'production' THEN m.picking_id END) AS return_pickings
  FROM stock_move m JOIN work_order w ON w.id = m.work_order_id
  WHERE m.picking_type_code = 'mrp_operation' AND m.picking_id IS NOT NULL
  GROUP BY w.order_id
), ph AS (
  SELECT order_id, sum(len(list_filter(photo_slots, lambda s: s.file_name IS NOT NULL))) AS photos
  FROM damage GROUP BY order_id
)
SELECT o.id AS order_id, coalesce(h.repair_hours, 0.0) AS repair_hours,
       CAST(coalesce(h.work_orders, 0) AS INTEGER), CAST(coalesce(p.issue_pickings, 0) AS INTEGER),
       CAST(coalesce(p.return_pickings, 0) AS INTEGER), CAST(coalesce(ph.photos, 0) AS INTEGER)
FROM repair_order o LEFT JOIN h ON h.order_id = o.id LEFT JOIN p ON p.order_id = o.id
LEFT JOIN ph ON ph.order_id = o.id
