-- Issue moves of stockable materials of started work orders.
SELECT w.id AS work_order_id, u.m.id AS material_id, u.m.product_id, u.m.quantity, u.m.uom_id,
       u.m.src_location_id, coalesce(w.mechanic1_id, w.mechanic2_id, w.mechanic3_id, w.mechanic4_id) AS employee_id,
       CAST(CASE WHEN w.state = 'done' THEN u.m.quantity ELSE 0 END AS DECIMAL(18,4)) AS done_quantity
FROM work_order w, unnest(w.materials) AS u(m)
WHERE w.state IN ('in_progress', 'done', 'rework')
  AND u.m.product_id IN (SELECT id FROM product WHERE type = 'product')
