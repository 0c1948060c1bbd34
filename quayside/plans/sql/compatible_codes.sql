-- Each damage line's location, damage type and repair type against the code links.
WITH loc AS (SELECT id AS l, unnest(coalesce(component_ids, [])) AS c FROM repair_code WHERE kind = 'location'),
dam AS (SELECT d, c, unnest(ls) AS l FROM (SELECT id AS d, unnest(coalesce(component_ids, [])) AS c,
                                                 coalesce(location_ids, []) AS ls
                                          FROM repair_code WHERE kind = 'damage') x),
rep AS (SELECT r, c, l, unnest(ds) AS d FROM (
          SELECT r, c, unnest(ls) AS l, ds FROM (
            SELECT id AS r, unnest(coalesce(component_ids, [])) AS c, coalesce(location_ids, []) AS ls,
                   coalesce(damage_ids, []) AS ds FROM repair_code WHERE kind = 'repair_type') y) z)
SELECT x.id AS damage_id,
  x.component_id IS NOT NULL AND x.location_id IS NOT NULL AND (
    EXISTS (SELECT 1 FROM loc WHERE loc.c = x.component_id AND loc.l = x.location_id)
    OR NOT EXISTS (SELECT 1 FROM loc WHERE loc.c = x.component_id)) AS location_ok,
  x.component_id IS NOT NULL AND x.location_id IS NOT NULL AND x.damage_type_id IS NOT NULL AND (
    EXISTS (SELECT 1 FROM dam WHERE dam.c = x.component_id AND dam.l = x.location_id AND dam.d = x.damage_type_id)
    OR NOT EXISTS (SELECT 1 FROM dam WHERE dam.c = x.component_id AND dam.l = x.location_id)) AS damage_ok,
  x.component_id IS NOT NULL AND x.location_id IS NOT NULL AND x.damage_type_id IS NOT NULL
  AND x.repair_type_id IS NOT NULL AND (
    EXISTS (SELECT 1 FROM rep WHERE rep.c = x.component_id AND rep.l = x.location_id AND rep.d = x.damage_type_id
            AND rep.r = x.repair_type_id)
    OR NOT EXISTS (SELECT 1 FROM rep WHERE rep.c = x.component_id AND rep.l = x.location_id
                   AND rep.d = x.damage_type_id)) AS repair_type_ok
FROM damage x
