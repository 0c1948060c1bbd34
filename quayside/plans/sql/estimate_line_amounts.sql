-- Each stored estimate line priced at its tariff line's tariff STS value.
WITH p AS (
  SELECT e.id AS estimate_id, e.tax_ids,
         round(e.sts * t.sts_value, 2) AS labour, e.material_price, t.sts_value
  FROM estimate e
  LEFT JOIN tariff_line l ON l.id = e.tariff_line_id
  LEFT JOIN tariff t ON t.id = l.tariff_id
), s AS (
  SELECT *, labour + material_price AS subtotal FROM p
), x AS (
  SELECT *, coalesce((SELECT sum(round(subtotal
              * CASE t WHEN 1 THEN 10 WHEN 2 THEN 5 WHEN 3 THEN 8 ELSE 0 END * 0.01, 2))
            FROM unnest(list_distinct(tax_ids)) AS u(t)), 0) AS tax
  FROM s
)
SELECT estimate_id,
       CAST(CASE WHEN sts_value IS NOT NULL THEN labour END AS DECIMAL(18,2)) AS labour_price,
       CAST(CASE WHEN sts_value IS NOT NULL THEN subtotal END AS DECIMAL(18,2)) AS subtotal,
       CAST(CASE WHEN sts_value IS NOT NULL THEN tax END AS DECIMAL(18,2)) AS tax,
       CAST(CASE WHEN sts_value IS NOT NULL THEN subtotal + tax END AS DECIMAL(18,2)) AS total
FROM x
