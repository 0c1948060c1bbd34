-- Hours from start to end plus rework time, 0 without both times.
SELECT id AS work_order_id,
       CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL
            THEN date_diff('microsecond', start_time, end_time) / 3600000000.0 + rework_time ELSE 0.0 END AS repair_time
FROM work_order
