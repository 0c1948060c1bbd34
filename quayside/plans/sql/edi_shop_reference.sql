-- Shop code and next sequence reference of EDI customers' orders.
WITH l AS (
  SELECT p.id AS partner_id, u.e.warehouse_id AS warehouse_id, arg_min(u.e, u.e.id) AS e
  FROM partner p, unnest(p.edi_lines) AS u(e) WHERE p.edi_partner GROUP BY p.id, u.e.warehouse_id
), o AS (
  SELECT o.id AS order_id, l.e FROM repair_order o JOIN partner p ON p.id = o.partner_id AND p.edi_partner
  LEFT JOIN l ON l.partner_id = o.partner_id AND l.warehouse_id = o.warehouse_id
)
SELECT order_id, e.shop_code,
       CASE WHEN e IS NOT NULL THEN e.sequence_prefix ||
         CAST(lpad(CAST(e.next_number + row_number() OVER (PARTITION BY e.id ORDER BY order_id) - 1 AS VARCHAR), 6, '0') AS VARCHAR) END
FROM o
