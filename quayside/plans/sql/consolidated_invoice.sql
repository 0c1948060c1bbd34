-- One invoice per passing batch of 2024-12-30.
WITH due AS (
  SELECT id FROM partner p WHERE p.customer AND (
    (p.invoice_type = 'weekly' AND TRY_CAST(p.invoice_weekday AS INTEGER) = isodow(DATE '2024-12-30') - 1)
    OR (p.invoice_type = 'monthly' AND TRY_CAST(p.invoice_day AS INTEGER) = day(DATE '2024-12-30')))
), sets AS (
  SELECT order_id, list_sort(list_distinct(flatten(list(tax_ids)))) AS tax_set FROM estimate GROUP BY order_id
), bo AS (
  SELECT o.id AS order_id, o.name, o.partner_id, o.currency_id, o.partner_invoice_id,
         coalesce(s.tax_set, []::BIGINT[]) AS tax_set
  FROM repair_order o LEFT JOIN sets s ON s.order_id = o.id
  WHERE o.state = '2binvoiced' AND o.partner_id IN (SELECT id FROM due)
), pass AS (
  SELECT bo.* FROM bo JOIN partner p ON p.id = bo.partner_id
  WHERE p.receivable_account_id IS NOT NULL AND len(bo.tax_set) <= 1
), amt AS (
  SELECT order_id, sum(quantity * (labour_price + material_price)) AS a,
         arg_max(tax_ids, id) AS last_taxes
  FROM estimate WHERE approved GROUP BY order_id
)
SELECT partner_id, currency_id, tax_set, CAST(count(*) AS INTEGER) AS order_count,
       string_agg(name, ', ' ORDER BY pass.order_id) AS origin,
       arg_max(coalesce(partner_invoice_id, partner_id), pass.order_id) AS invoice_partner_id,
       CAST(coalesce(sum(amt.a), 0) AS DECIMAL(18,2)) AS amount_untaxed,
       arg_max(coalesce(amt.last_taxes, []::BIGINT[]), pass.order_id) AS tax_ids
FROM pass LEFT JOIN amt ON amt.order_id = pass.order_id
GROUP BY partner_id, currency_id, tax_set
