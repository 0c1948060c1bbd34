-- Per-order master lines of the passing batches of 2024-12-30.
WITH due AS (
  SELECT id FROM partner p WHERE p.customer AND (
    (p.invoice_type = 'weekly' AND TRY_CAST(p.invoice_weekday AS INTEGER) = isodow(DATE '2024-12-30') - 1)
    OR (p.invoice_type = 'monthly' AND TRY_CAST(p.invoice_day AS INTEGER) = day(DATE '2024-12-30')))
), sets AS (
  SELECT order_id, list_sort(list_distinct(flatten(list(tax_ids)))) AS tax_set FROM estimate GROUP BY order_id
), pass AS (
  SELECT o.id AS order_id, o.partner_id, o.product_qty, coalesce(s.tax_set, []::BIGINT[]) AS tax_set
  FROM repair_order o LEFT JOIN sets s ON s.order_id = o.id JOIN partner p ON p.id = o.partner_id
  WHERE o.state = '2binvoiced' AND o.partner_id IN (SELECT id FROM due)
    AND p.receivable_account_id IS NOT NULL AND len(coalesce(s.tax_set, []::BIGINT[])) <= 1
), s AS (
  SELECT order_id, sum(quantity * labour_price) AS labour, sum(quantity * material_price) AS material
  FROM estimate WHERE approved GROUP BY order_id
), t AS (
  SELECT pass.order_id, pass.partner_id, pass.tax_set, coalesce(s.labour, 0) AS labour,
         coalesce(s.material, 0) AS material,
         round((coalesce(s.labour, 0) + coalesce(s.material, 0)) * pass.product_qty, 2) AS subtotal
  FROM pass LEFT JOIN s ON s.order_id = pass.order_id
), x AS (
  SELECT *, coalesce((SELECT sum(round(subtotal * CASE tx WHEN 1 THEN 10 WHEN 2 THEN 5 WHEN 3 THEN 8 ELSE 0 END * 0.01, 2))
                      FROM unnest(tax_set) AS u(tx)), 0) AS tax FROM t
)
SELECT order_id, partner_id, CAST(labour AS DECIMAL(18,2)), CAST(material AS DECIMAL(18,2)),
       CAST(subtotal AS DECIMAL(18,2)), CAST(tax AS DECIMAL(18,2)), CAST(subtotal + tax AS DECIMAL(18,2))
FROM x
