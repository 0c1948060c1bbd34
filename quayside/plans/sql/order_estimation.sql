-- Per order with a tariff: priced and unpriced damage lines, fresh totals and the approval gate.
WITH tl AS (
  SELECT t.id, t.tariff_id, t.quantity, t.sts, t.material_price, t.tax_ids,
         coalesce(c1.code, '') || '|' || coalesce(c2.code, '') || '|' || coalesce(c3.code, '') || '|'
           || coalesce(c4.code, '') || '|' || CAST(CAST(trunc(t.length) AS BIGINT) AS VARCHAR)
           || ' x ' || CAST(CAST(trunc(t.width) AS BIGINT) AS VARCHAR) AS code
  FROM tariff_line t
  LEFT JOIN repair_code c1 ON c1.id = t.component_id LEFT JOIN repair_code c2 ON c2.id = t.location_id
  LEFT JOIN repair_code c3 ON c3.id = t.damage_type_id LEFT JOIN repair_code c4 ON c4.id = t.repair_type_id
), firsts AS (SELECT tariff_id, quantity, code, min(id) AS line_id FROM tl GROUP BY ALL),
d AS (
  SELECT d.id AS damage_id, d.order_id, o.tariff_id, d.quantity,
         c1.code || '|' || c2.code || '|' || c3.code || '|' || c4.code || '|'
           || coalesce(nullif(d.length, ''), '0') || ' x ' || coalesce(nullif(d.width, ''), '0') AS code
  FROM damage d JOIN repair_order o ON o.id = d.order_id AND o.tariff_id IS NOT NULL
  LEFT JOIN repair_code c1 ON c1.id = d.component_id LEFT JOIN repair_code c2 ON c2.id = d.location_id
  LEFT JOIN repair_code c3 ON c3.id = d.damage_type_id LEFT JOIN repair_code c4 ON c4.id = d.repair_type_id
), m AS (
  SELECT d.order_id, d.tariff_id, f.line_id FROM d
  LEFT JOIN firsts f ON f.tariff_id = d.tariff_id AND f.quantity = d.quantity AND f.code = d.code
), lines AS (
  SELECT m.order_id, tl.sts, tl.tax_ids, round(tl.sts * h.sts_value, 2) + tl.material_price AS raw_sub
  FROM m JOIN tl ON tl.id = m.line_id LEFT JOIN tariff h ON h.id = m.tariff_id
), priced AS (
  SELECT order_id, sts, tax_ids, round(raw_sub, 2) AS subtotal FROM lines
), taxed AS (
  SELECT *, coalesce((SELECT sum(round(subtotal * CASE t WHEN 1 THEN 10 WHEN 2 THEN 5 WHEN 3 THEN 8 ELSE 0 END * 0.01, 2))
                      FROM unnest(list_distinct(tax_ids)) AS u(t)), 0) AS tax FROM priced
), agg AS (
  SELECT order_id, sum(subtotal) AS untaxed, sum(tax) AS tax, sum(subtotal + tax) AS total, sum(sts) AS sts,
         count(*) AS n, bool_or(len(tax_ids) = 0) AS any_empty,
         count(DISTINCT t) AS n_tax
  FROM (SELECT *, unnest(CASE WHEN len(tax_ids) = 0 THEN [NULL] ELSE tax_ids END) AS t FROM taxed) x
  GROUP BY order_id
), sums AS (
  SELECT order_id, sum(subtotal) AS untaxed, sum(tax) AS tax, sum(subtotal + tax) AS total, sum(sts) AS sts
  FROM taxed GROUP BY order_id
), cnt AS (
  SELECT order_id, count(line_id) AS priced_lines, count(*) - count(line_id) AS unpriced_lines FROM m GROUP BY order_id
)
SELECT o.id AS order_id, CAST(coalesce(c.priced_lines, 0) AS INTEGER), CAST(coalesce(c.unpriced_lines, 0) AS INTEGER),
       CAST(coalesce(s.untaxed, 0) AS DECIMAL(18,2)), CAST(coalesce(s.tax, 0) AS DECIMAL(18,2)),
       CAST(coalesce(s.total, 0) AS DECIMAL(18,2)), CAST(coalesce(s.sts, 0) AS DECIMAL(18,4)),
       CASE WHEN o.state <> 'submitted' THEN false
            WHEN coalesce(a.any_empty, false) OR coalesce(a.n_tax, 0) > 1 THEN false
            WHEN coalesce(a.n, 0) = 0 THEN false ELSE true END AS gate_ok,
       CASE WHEN o.state <> 'submitted' THEN 'not submitted'
            WHEN coalesce(a.any_empty, false) OR coalesce(a.n_tax, 0) > 1 THEN 'mixed or missing tax'
            WHEN coalesce(a.n, 0) = 0 THEN 'no approved line' END AS gate_reason
FROM repair_order o LEFT JOIN cnt c ON c.order_id = o.id LEFT JOIN sums s ON s.order_id = o.id
LEFT JOIN agg a ON a.order_id = o.id
WHERE o.tariff_id IS NOT NULL
