-- Visits and approved value per normalised container number.
WITH o AS (
  SELECT id, nullif(upper(replace(container_label, ' ', '')), '') AS container, create_date, warehouse_id
  FROM repair_order
), v AS (SELECT order_id, sum(labour_price + material_price) AS v FROM estimate WHERE approved GROUP BY order_id)
SELECT container, count(*) AS visits, min(create_date) AS first_visit, max(create_date) AS last_visit,
       count(DISTINCT warehouse_id) AS depots, CAST(coalesce(sum(v.v), 0) AS DECIMAL(28,2)) AS approved_untaxed
FROM o LEFT JOIN v ON v.order_id = o.id WHERE container IS NOT NULL GROUP BY container
