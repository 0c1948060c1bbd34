-- A single invoice per order awaiting invoice, or the reason it cannot be made.
WITH a AS (
  SELECT order_id, sum(quantity * (labour_price + material_price)) AS amount, count(*) AS n,
         list_sort(list_distinct(flatten(list(tax_ids)))) AS taxes
  FROM estimate WHERE approved GROUP BY order_id
)
SELECT o.id AS order_id, coalesce(o.partner_invoice_id, o.partner_id) AS invoice_partner_id,
       t.currency_id, CAST(coalesce(a.amount, 0) AS DECIMAL(18,2)) AS amount_untaxed,
       coalesce(a.taxes, []::BIGINT[]) AS tax_ids,
       p.receivable_account_id IS NOT NULL AND coalesce(a.n, 0) > 0 AS ok,
       CASE WHEN p.receivable_account_id IS NULL THEN 'no receivable account'
            WHEN coalesce(a.n, 0) = 0 THEN 'no approved line' END AS reason
FROM repair_order o LEFT JOIN a ON a.order_id = o.id LEFT JOIN tariff t ON t.id = o.tariff_id
LEFT JOIN partner p ON p.id = o.partner_id
WHERE o.state = '2binvoiced'
