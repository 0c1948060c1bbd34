-- First failing approval rule per order.
WITH a AS (
  SELECT order_id, count(*) AS n,
         bool_or(len(coalesce(tax_ids, []::BIGINT[])) = 0) AS any_empty,
         count(DISTINCT t) AS n_tax
  FROM (SELECT order_id, tax_ids, unnest(CASE WHEN len(tax_ids) = 0 THEN [NULL] ELSE tax_ids END) AS t
        FROM estimate WHERE approved) x
  GROUP BY order_id
), r AS (
  SELECT o.id AS order_id,
         CASE WHEN o.state <> 'submitted' THEN 'not submitted'
              WHEN coalesce(a.any_empty, false) OR coalesce(a.n_tax, 0) > 1 THEN 'mixed or missing tax'
              WHEN coalesce(a.n, 0) = 0 THEN 'no approved line' END AS reason
  FROM repair_order o LEFT JOIN a ON a.order_id = o.id
)
SELECT order_id, reason IS NULL AS ok, reason FROM r
