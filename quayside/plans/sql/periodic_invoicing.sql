-- The billing run of 2024-12-30: every batch, its gate and the invoiced amount of passing ones.
WITH due AS (
  SELECT id FROM partner p WHERE p.customer AND (
    (p.invoice_type = 'weekly' AND TRY_CAST(p.invoice_weekday AS INTEGER) = isodow(DATE '2024-12-30') - 1)
    OR (p.invoice_type = 'monthly' AND TRY_CAST(p.invoice_day AS INTEGER) = day(DATE '2024-12-30')))
), sets AS (
  SELECT order_id, list_sort(list_distinct(flatten(list(tax_ids)))) AS tax_set FROM estimate GROUP BY order_id
), bo AS (
  SELECT o.id AS order_id, o.partner_id, o.currency_id, coalesce(s.tax_set, []::BIGINT[]) AS tax_set
  FROM repair_order o LEFT JOIN sets s ON s.order_id = o.id
  WHERE o.state = '2binvoiced' AND o.partner_id IN (SELECT id FROM due)
), amt AS (SELECT order_id, sum(quantity * (labour_price + material_price)) AS a FROM estimate WHERE approved GROUP BY order_id),
b AS (
  SELECT bo.partner_id, bo.currency_id, bo.tax_set, count(*) AS n, sum(coalesce(amt.a, 0)) AS amount
  FROM bo LEFT JOIN amt ON amt.order_id = bo.order_id GROUP BY bo.partner_id, bo.currency_id, bo.tax_set
)
SELECT b.partner_id, b.currency_id, b.tax_set, CAST(b.n AS INTEGER),
       p.receivable_account_id IS NOT NULL AND len(b.tax_set) <= 1 AS ok,
       CASE WHEN p.receivable_account_id IS NULL THEN 'no receivable account'
            WHEN len(b.tax_set) > 1 THEN 'several taxes' END AS reason,
       CASE WHEN p.receivable_account_id IS NOT NULL AND len(b.tax_set) <= 1 THEN CAST(b.amount AS DECIMAL(18,2)) END
FROM b LEFT JOIN partner p ON p.id = b.partner_id
