-- Approved lines of orders to review, numbered per (customer, currency), plus a total row.
WITH l AS (
  SELECT o.partner_id, o.currency_id, o.id AS order_id, e.id AS estimate_id,
         e.labour_price * e.quantity AS labour, e.material_price * e.quantity AS material,
         e.labour_price + e.material_price AS subtotal, e.tax_ids
  FROM estimate e JOIN repair_order o ON o.id = e.order_id
  WHERE e.approved AND o.state = 'to_review'
), x AS (
  SELECT *, coalesce((SELECT sum(round(subtotal * CASE t WHEN 1 THEN 10 WHEN 2 THEN 5 WHEN 3 THEN 8 ELSE 0 END * 0.01, 2))
                      FROM unnest(list_distinct(tax_ids)) AS u(t)), 0) AS tax FROM l
)
SELECT partner_id, currency_id,
       CAST(row_number() OVER (PARTITION BY partner_id, currency_id ORDER BY order_id, estimate_id) AS INTEGER),
       estimate_id, false, CAST(labour AS DECIMAL(18,2)), CAST(material AS DECIMAL(18,2)),
       CAST(subtotal AS DECIMAL(18,2)), CAST(tax AS DECIMAL(18,2)), CAST(subtotal + tax AS DECIMAL(18,2))
FROM x
UNION ALL
SELECT partner_id, currency_id, NULL, NULL, true, CAST(sum(labour) AS DECIMAL(18,2)),
       CAST(sum(material) AS DECIMAL(18,2)), CAST(sum(subtotal) AS DECIMAL(18,2)),
       CAST(sum(tax) AS DECIMAL(18,2)), CAST(sum(subtotal + tax) AS DECIMAL(18,2))
FROM x GROUP BY partner_id, currency_id
