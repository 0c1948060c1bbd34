-- In-progress orders whose work orders are all finished or checked.
WITH s AS (
  SELECT order_id, bool_and(qc_status IS NOT NULL OR state IN ('done', 'cancel')) AS complete,
         max(end_time) AS last_end, arg_min_null(mechanic1_id, id) AS first_mech
  FROM work_order GROUP BY order_id
)
SELECT o.id AS order_id, s.complete, CASE WHEN s.complete THEN s.last_end END AS completion_time,
       coalesce(o.qc_staff_id, s.first_mech) AS qc_staff_id,
       CASE WHEN s.complete AND coalesce(o.qc_staff_id, s.first_mech) IS NOT NULL THEN 'to_review' ELSE 'in_progress' END
FROM repair_order o JOIN s ON s.order_id = o.id WHERE o.state = 'in_progress'
