-- Stock value at 2025-01-01 by age, per depot and category with its subcategories, with totals.
WITH m AS (
  SELECT DISTINCT * FROM stock_move
  WHERE state = 'done' AND date <= TIMESTAMP '2025-01-01' AND 'internal' IN (src_usage, dest_usage)
), f AS (
  SELECT m.warehouse_id, p.category, date_diff('second', m.date, TIMESTAMP '2025-01-01') / 86400.0 AS age,
         quantity * (CAST(dest_usage = 'internal' AS INT) - CAST(src_usage = 'internal' AS INT)) AS q,
         CAST(p.standard_price AS DECIMAL(14,4)) AS price
  FROM m JOIN product p ON p.id = m.product_id AND p.type = 'product'
), c AS (
  SELECT DISTINCT category, array_to_string(parts[1:n], ' / ') AS level
  FROM (SELECT category, string_split(category, ' / ') AS parts FROM product), range(1, 20) r(n) WHERE n <= len(parts)
  UNION ALL SELECT DISTINCT category, NULL FROM product
), d AS (SELECT DISTINCT warehouse_id, warehouse_id AS depot FROM f UNION ALL SELECT DISTINCT warehouse_id, NULL FROM f)
SELECT d.depot, c.level, CAST(sum(q) AS DECIMAL(28,4)), CAST(round(sum(q * price), 2) AS DECIMAL(28,2)),
  CAST(round(coalesce(sum(q * price) FILTER (WHERE age < 30), 0), 2) AS DECIMAL(28,2)),
  CAST(round(coalesce(sum(q * price) FILTER (WHERE age >= 31 AND age < 61), 0), 2) AS DECIMAL(28,2)),
  CAST(round(coalesce(sum(q * price) FILTER (WHERE age >= 62 AND age < 92), 0), 2) AS DECIMAL(28,2)),
  CAST(round(coalesce(sum(q * price) FILTER (WHERE age >= 93 AND age < 123), 0), 2) AS DECIMAL(28,2)),
  CAST(round(coalesce(sum(q * price) FILTER (WHERE age >= 124 AND age < 154), 0), 2) AS DECIMAL(28,2)),
  CAST(round(coalesce(sum(q * price) FILTER (WHERE age >= 155 AND age < 185), 0), 2) AS DECIMAL(28,2)),
  CAST(round(coalesce(sum(q * price) FILTER (WHERE age >= 186), 0), 2) AS DECIMAL(28,2))
FROM f JOIN c ON c.category = f.category JOIN d ON d.warehouse_id = f.warehouse_id
GROUP BY d.depot, c.level
