-- Each order with its depot's first repair-issue and repair-return operation types.
SELECT o.id, o.warehouse_id,
  (SELECT min(id) FROM operation_type t WHERE t.warehouse_id = o.warehouse_id AND repair AND src_usage = 'internal' AND dest_usage = 'production'),
  (SELECT min(id) FROM operation_type t WHERE t.warehouse_id = o.warehouse_id AND return_repair AND src_usage = 'production' AND dest_usage = 'internal')
FROM repair_order o
