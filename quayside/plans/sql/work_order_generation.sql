-- New work orders for approved lines of submitted orders that pass the approval gate.
WITH a AS (
  SELECT order_id, count(*) AS n, bool_or(len(coalesce(tax_ids, []::BIGINT[])) = 0) AS any_empty,
         count(DISTINCT t) AS n_tax
  FROM (SELECT order_id, tax_ids, unnest(CASE WHEN len(tax_ids) = 0 THEN [NULL] ELSE tax_ids END) AS t
        FROM estimate WHERE approved) x GROUP BY order_id
), ok AS (
  SELECT o.id FROM repair_order o JOIN a ON a.order_id = o.id
  WHERE o.state = 'submitted' AND NOT a.any_empty AND a.n_tax <= 1 AND a.n > 0
)
SELECT e.id AS estimate_id, e.order_id, e.tariff_line_id, t.component_id, t.location_id, t.damage_type_id,
       t.repair_type_id, CAST(e.quantity AS DECIMAL(18,4)) AS quantity,
       CAST(t.sts * e.quantity AS DECIMAL(18,4)) AS sts,
       CAST(CAST(t.width AS DOUBLE) AS VARCHAR) || ' x ' || CAST(CAST(t.length AS DOUBLE) AS VARCHAR) AS dimension,
       'new' AS state
FROM estimate e JOIN tariff_line t ON t.id = e.tariff_line_id
WHERE e.approved AND e.order_id IN (SELECT id FROM ok)
