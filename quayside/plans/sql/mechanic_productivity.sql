-- Finished work orders, planned STS and hours per credited mechanic.
WITH w AS (
  SELECT id, sts, CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL
         THEN date_diff('microsecond', start_time, end_time) / 3600000000.0 + rework_time ELSE 0.0 END AS h,
         list_distinct(list_filter([mechanic1_id, mechanic2_id, mechanic3_id, mechanic4_id], lambda x: x IS NOT NULL)) AS ms
  FROM work_order WHERE state = 'done'
), c AS (SELECT unnest(ms) AS mechanic_id, sts, h FROM w)
SELECT mechanic_id, count(*) AS done_orders, CAST(sum(sts) AS DECIMAL(28,4)) AS planned_sts, sum(h) AS actual_hours,
       CASE WHEN sum(sts) <> 0 THEN sum(h) / CAST(sum(sts) AS DOUBLE) END AS ratio
FROM c GROUP BY mechanic_id
