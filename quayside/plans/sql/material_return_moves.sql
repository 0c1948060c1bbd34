-- Return moves of returnable stockable materials of started work orders.
SELECT w.id AS work_order_id, u.m.id AS material_id, u.m.product_id,
       CAST(u.m.quantity * w.quantity AS DECIMAL(18,4)) AS quantity, u.m.uom_id
FROM work_order w JOIN tariff_line t ON t.id = w.tariff_line_id, unnest(t.materials) AS u(m)
WHERE w.state IN ('in_progress', 'done', 'rework')
  AND u.m.product_id IN (SELECT id FROM product WHERE type = 'product' AND return_required)
