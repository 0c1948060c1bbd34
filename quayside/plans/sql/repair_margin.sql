-- Revenue at the rate of the completion date, cost of parts used and hours, per customer and month.
WITH x AS (SELECT id AS rate_id, exchange_rate.currency_id AS cur, exchange_rate.valid_from AS valid_from, exchange_rate.rate AS market
           FROM office_record WHERE exchange_rate IS NOT NULL),
o AS (SELECT o.id, o.partner_id, o.completion_date, CASE WHEN o.tariff_id IS NULL THEN o.currency_id ELSE t.currency_id END AS cur
      FROM repair_order o LEFT JOIN tariff t ON t.id = o.tariff_id WHERE o.state IN ('2binvoiced', 'draft_invoice', 'invoiced', 'done')),
r AS (SELECT o.id, CAST(CASE WHEN any_value(o.cur) = 1 THEN 1 ELSE coalesce(arg_max(x.market, (x.valid_from, x.rate_id)), 1) END AS DECIMAL(18,6)) AS rate
      FROM o LEFT JOIN x ON x.cur = o.cur AND (o.completion_date IS NULL OR x.valid_from <= o.completion_date) GROUP BY o.id),
e AS (SELECT order_id, sum(quantity * (labour_price + material_price)) AS billed FROM estimate WHERE approved GROUP BY order_id),
m AS (SELECT order_id, unnest(materials) AS m FROM work_order),
c AS (SELECT order_id, round(sum(coalesce(m.actual_quantity, 0)) * any_value(p.standard_price), 2) AS cost
      FROM m JOIN product p ON p.id = m.product_id AND p.type = 'product' GROUP BY order_id, p.id),
q AS (SELECT order_id, sum(cost) AS cost FROM c GROUP BY order_id),
h AS (SELECT order_id, sum(repair_time) AS hours FROM (SELECT id AS work_order_id,
       CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL
            THEN date_diff('microsecond', start_time, end_time) / 3600000000.0 + rework_time ELSE 0.0 END AS repair_time
FROM work_order) h JOIN work_order w ON w.id = h.work_order_id GROUP BY order_id),
s AS (SELECT o.partner_id, CAST(date_trunc('month', o.completion_date) AS DATE) AS month, count(*) AS orders,
             coalesce(sum(round(CAST(e.billed AS DECIMAL(38,12)) / r.rate, 2)), 0) AS revenue,
             coalesce(sum(q.cost), 0) AS parts_cost, coalesce(sum(h.hours), 0) AS hours
      FROM o JOIN r ON r.id = o.id LEFT JOIN e ON e.order_id = o.id LEFT JOIN q ON q.order_id = o.id LEFT JOIN h ON h.order_id = o.id
      GROUP BY ALL)
SELECT partner_id, month, orders, CAST(revenue AS DECIMAL(28,2)), CAST(parts_cost AS DECIMAL(28,2)),
       CAST(revenue - parts_cost AS DECIMAL(28,2)) AS margin, hours FROM s
