-- Orders x work orders x materials with hours and lead times, identical rows once.
SELECT DISTINCT o.id AS order_id, o.container_label, o.partner_id, o.warehouse_id, o.qc_staff_id, o.state,
       w.component_id, w.location_id, w.damage_type_id, w.repair_type_id,
       u.m.product_id AS product_id, u.m.quantity AS planned_qty, u.m.actual_quantity AS actual_qty, w.sts,
       CASE WHEN w.start_time IS NOT NULL AND w.end_time IS NOT NULL
            THEN date_diff('microsecond', w.start_time, w.end_time) / 3600000000.0 + w.rework_time ELSE 0.0 END,
       CASE WHEN o.approval_date IS NULL THEN 0.0
            ELSE trunc(date_diff('microsecond', o.create_date, o.approval_date) / 60000000) / 1440.0 END,
       CASE WHEN o.approval_date IS NULL OR o.repair_date IS NULL THEN 0.0
            ELSE trunc(date_diff('microsecond', o.approval_date, o.repair_date) / 60000000) / 1440.0 END,
       CASE WHEN o.repair_date IS NULL OR o.completion_date IS NULL THEN 0.0
            ELSE trunc(date_diff('microsecond', o.repair_date, o.completion_date) / 60000000) / 1440.0 END
FROM repair_order o JOIN work_order w ON w.order_id = o.id, unnest(w.materials) AS u(m)
WHERE o.state IN ('approved', 'planned', 'in_progress', 'to_review', 'draft_invoice', 'invoiced', 'done')
