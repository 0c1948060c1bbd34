-- Open incoming moves numbered 5, 10, 15 ... per picking.
WITH m AS (SELECT DISTINCT ON (id) * FROM stock_move
           WHERE picking_type_code = 'incoming' AND state IN ('draft', 'confirmed', 'assigned') AND picking_id IS NOT NULL)
SELECT id AS move_id, picking_id,
       CAST(5 * row_number() OVER (PARTITION BY picking_id ORDER BY date_expected NULLS LAST, id) AS INTEGER) AS sequence
FROM m
