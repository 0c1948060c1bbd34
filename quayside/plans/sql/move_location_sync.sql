-- Issue moves with the source location of their work order's latest material of the product.
WITH mv AS (SELECT DISTINCT ON (id) id, work_order_id, product_id, src_location_id FROM stock_move
            WHERE work_order_id IS NOT NULL AND picking_type_code = 'mrp_operation' AND src_usage = 'internal'),
mat AS (
  SELECT w.id AS work_order_id, u.m.product_id AS product_id, arg_max(u.m.src_location_id, u.m.id) AS loc
  FROM work_order w, unnest(w.materials) AS u(m) WHERE u.m.src_location_id IS NOT NULL
  GROUP BY w.id, u.m.product_id
)
SELECT mv.id AS move_id, mv.work_order_id, coalesce(mat.loc, mv.src_location_id) AS src_location_id,
       coalesce(mat.loc, mv.src_location_id) IS DISTINCT FROM mv.src_location_id AS changed
FROM mv LEFT JOIN mat ON mat.work_order_id = mv.work_order_id AND mat.product_id = mv.product_id
