-- Lowest active tariff of each order's customer, and its currency (else the company's, 1).
WITH f AS (SELECT partner_id, min(id) AS tariff_id FROM tariff WHERE active GROUP BY partner_id)
SELECT o.id AS order_id, f.tariff_id, coalesce(t.currency_id, 1) AS currency_id
FROM repair_order o LEFT JOIN f ON f.partner_id = o.partner_id LEFT JOIN tariff t ON t.id = f.tariff_id
