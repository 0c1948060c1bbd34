-- Data problems of orders, damage lines and EDI partners.
WITH edi AS (SELECT id FROM partner WHERE edi_partner),
eo AS (SELECT * FROM repair_order WHERE partner_id IN (SELECT id FROM edi))
SELECT DISTINCT * FROM (
  SELECT 'damage' AS entity, id AS entity_id, 'non-integer length' AS reason FROM damage
  WHERE coalesce(length, '') <> '' AND NOT regexp_full_match(trim(length), '[+-]?[0-9]+')
  UNION ALL
  SELECT 'damage', id, 'non-integer width' FROM damage
  WHERE coalesce(width, '') <> '' AND NOT regexp_full_match(trim(width), '[+-]?[0-9]+')
  UNION ALL
  SELECT 'partner', id, 'no EDI line' FROM partner WHERE edi_partner AND len(coalesce(edi_lines, [])) = 0
  UNION ALL SELECT 'order', id, 'missing mode' FROM eo WHERE mode_id IS NULL
  UNION ALL SELECT 'order', id, 'missing cause' FROM eo WHERE coalesce(repair_cause, '') = ''
  UNION ALL SELECT 'order', id, 'missing reference' FROM eo WHERE coalesce(reference, '') = ''
  UNION ALL
  SELECT 'damage', d.id, 'missing third-party flag' FROM damage d
  WHERE d.order_id IN (SELECT id FROM eo) AND coalesce(d.third_party_indicator, '') = ''
  UNION ALL
  SELECT 'order', o.id, 'product not repairable' FROM repair_order o JOIN product p ON p.id = o.product_id
  WHERE NOT coalesce(p.repair_ok, false)) x
