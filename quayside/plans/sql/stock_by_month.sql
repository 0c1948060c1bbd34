-- Opening, received, issued and closing stock per depot, product and month until December 2024.
WITH m AS (
  SELECT DISTINCT id, warehouse_id, product_id, quantity, CAST(date_trunc('month', date) AS DATE) AS month, dest_usage = 'internal' AS into_stock
  FROM stock_move
  WHERE state = 'done' AND date < TIMESTAMP '2025-01-01' AND (dest_usage = 'internal') <> (src_usage = 'internal')
), k AS (SELECT warehouse_id, product_id, min(month) AS first FROM m GROUP BY ALL),
c AS (SELECT warehouse_id, product_id, CAST(unnest(generate_series(first, DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM k),
s AS (
  SELECT c.warehouse_id, c.product_id, c.month, coalesce(sum(quantity) FILTER (into_stock), 0) AS received,
         coalesce(sum(quantity) FILTER (NOT into_stock), 0) AS issued
  FROM c LEFT JOIN m ON m.warehouse_id IS NOT DISTINCT FROM c.warehouse_id AND m.product_id IS NOT DISTINCT FROM c.product_id AND m.month = c.month
  GROUP BY ALL
), r AS (SELECT *, sum(received - issued) OVER (PARTITION BY warehouse_id, product_id ORDER BY month) AS closing FROM s)
SELECT r.warehouse_id, r.product_id, r.month, closing - received + issued AS opening, received, issued, closing,
       CAST(round(closing * p.standard_price, 2) AS DECIMAL(28,2)) AS value
FROM r LEFT JOIN product p ON p.id = r.product_id
