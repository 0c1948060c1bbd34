-- Orders awaiting invoice of customers due on 2024-12-30, with their currency and tax set.
WITH due AS (
  SELECT id FROM partner p WHERE p.customer AND (
    (p.invoice_type = 'weekly' AND TRY_CAST(p.invoice_weekday AS INTEGER) = isodow(DATE '2024-12-30') - 1)
    OR (p.invoice_type = 'monthly' AND TRY_CAST(p.invoice_day AS INTEGER) = day(DATE '2024-12-30')))
), sets AS (
  SELECT order_id, list_sort(list_distinct(flatten(list(tax_ids)))) AS tax_set FROM estimate GROUP BY order_id
)
SELECT o.id AS order_id, o.partner_id, o.currency_id, coalesce(s.tax_set, []::BIGINT[]) AS tax_set
FROM repair_order o LEFT JOIN sets s ON s.order_id = o.id
WHERE o.state = '2binvoiced' AND o.partner_id IN (SELECT id FROM due)
