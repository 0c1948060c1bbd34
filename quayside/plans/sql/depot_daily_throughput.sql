-- Orders created, approved and completed per depot and day.
WITH e AS (
  SELECT warehouse_id, CAST(create_date AS DATE) AS day, 1 AS c, 0 AS a, 0 AS d FROM repair_order WHERE create_date IS NOT NULL
  UNION ALL SELECT warehouse_id, CAST(approval_date AS DATE), 0, 1, 0 FROM repair_order WHERE approval_date IS NOT NULL
  UNION ALL SELECT warehouse_id, CAST(completion_date AS DATE), 0, 0, 1 FROM repair_order WHERE completion_date IS NOT NULL)
SELECT warehouse_id, day, sum(c) AS created, sum(a) AS approved, sum(d) AS completed FROM e GROUP BY warehouse_id, day
