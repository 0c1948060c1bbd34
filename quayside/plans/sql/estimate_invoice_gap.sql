-- Approved estimate total against quantity-scaled invoice amount of billed orders.
WITH s AS (SELECT order_id, sum(labour_price + material_price) AS est,
                  sum(quantity * (labour_price + material_price)) AS inv
           FROM estimate WHERE approved GROUP BY order_id)
SELECT o.id AS order_id, CAST(coalesce(est, 0) AS DECIMAL(28,2)), CAST(coalesce(inv, 0) AS DECIMAL(28,2)),
       CAST(coalesce(inv, 0) - coalesce(est, 0) AS DECIMAL(28,2))
FROM repair_order o LEFT JOIN s ON s.order_id = o.id
WHERE o.state IN ('2binvoiced', 'draft_invoice', 'invoiced', 'done')
