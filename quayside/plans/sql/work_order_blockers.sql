-- Work orders blocked from starting, finishing or failing QC.
WITH m AS (SELECT w.id, w.state, u.m.product_id AS product_id, u.m.src_location_id AS src,
                  u.m.actual_quantity AS actual
           FROM work_order w, unnest(w.materials) AS u(m))
SELECT DISTINCT id AS work_order_id, 'start' AS step, 'missing source location' AS reason FROM m
WHERE state IN ('new', 'assigned') AND src IS NULL AND product_id IN (SELECT id FROM product WHERE type = 'product')
UNION
SELECT DISTINCT id, 'done', 'zero actual quantity' FROM m
WHERE state IN ('in_progress', 'rework') AND (actual IS NULL OR actual <= 0)
UNION
SELECT w.id, 'qc_fail', 'no mechanic' FROM work_order w JOIN repair_order o ON o.id = w.order_id
WHERE o.state IN ('to_review', 'rework') AND w.state <> 'cancel'
  AND coalesce(w.mechanic1_id, w.mechanic2_id, w.mechanic3_id, w.mechanic4_id) IS NULL
