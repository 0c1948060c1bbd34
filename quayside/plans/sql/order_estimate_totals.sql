-- Approved stored estimate lines summed per order; zeros for orders without any.
WITH lines AS (
  SELECT e.order_id, e.sts, e.labour_price + e.material_price AS subtotal,
         coalesce((SELECT sum(round((e.labour_price + e.material_price)
                       * CASE t WHEN 1 THEN 10 WHEN 2 THEN 5 WHEN 3 THEN 8 ELSE 0 END * 0.01, 2))
                   FROM unnest(list_distinct(e.tax_ids)) AS u(t)), 0) AS tax
  FROM estimate e WHERE e.approved
)
SELECT o.id AS order_id,
       CAST(coalesce(sum(l.subtotal), 0) AS DECIMAL(18,2)) AS untaxed,
       CAST(coalesce(sum(l.tax), 0) AS DECIMAL(18,2)) AS tax,
       CAST(coalesce(sum(l.subtotal + l.tax), 0) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(sum(l.sts), 0) AS DECIMAL(18,4)) AS sts
FROM repair_order o LEFT JOIN lines l ON l.order_id = o.id
GROUP BY o.id
