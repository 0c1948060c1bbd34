-- Consecutive visits of a container within 90 days sharing a (component, location, damage type).
WITH o AS (
  SELECT id, nullif(upper(replace(container_label, ' ', '')), '') AS container, create_date FROM repair_order
), v AS (
  SELECT container, id AS first_order_id, create_date AS t0,
         lead(id) OVER (PARTITION BY container ORDER BY create_date, id) AS next_order_id,
         lead(create_date) OVER (PARTITION BY container ORDER BY create_date, id) AS t1
  FROM o WHERE container IS NOT NULL
), p AS (SELECT * FROM v WHERE next_order_id IS NOT NULL AND t1 < t0 + INTERVAL 90 DAY),
d AS (SELECT DISTINCT order_id, component_id, location_id, damage_type_id FROM damage
      WHERE component_id IS NOT NULL AND location_id IS NOT NULL AND damage_type_id IS NOT NULL)
SELECT p.container, p.first_order_id, p.next_order_id, a.component_id, a.location_id, a.damage_type_id,
       CAST(date_diff('microsecond', p.t0, p.t1) // 86400000000 AS INTEGER) AS days_between
FROM p JOIN d a ON a.order_id = p.first_order_id
JOIN d b ON b.order_id = p.next_order_id AND b.component_id = a.component_id AND b.location_id = a.location_id
  AND b.damage_type_id = a.damage_type_id
