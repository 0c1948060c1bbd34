-- Submitted values of logged fast-mode writes.
WITH c AS (SELECT DISTINCT ON (id) * FROM call_log WHERE method = 'write' AND model = 'repair.tariff.line'),
v AS (SELECT id, e.name, e.value, i FROM c, unnest(vals) WITH ORDINALITY AS u(e, i))
SELECT id AS call_id, name AS field_name, CAST(NULL AS VARCHAR) AS old_value, arg_max(value, i) AS new_value
FROM v WHERE name NOT IN ('id', 'create_uid', 'create_date', 'write_uid', 'write_date', 'display_name', '__last_update')
GROUP BY id, name
