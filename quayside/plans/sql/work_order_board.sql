-- Work orders counted by container, first mechanic, state and QC status.
WITH w AS (SELECT w.*, o.container_label FROM work_order w LEFT JOIN repair_order o ON o.id = w.order_id)
SELECT 'container' AS dimension, container_label AS value, count(*) AS work_orders FROM w GROUP BY container_label
UNION ALL SELECT 'mechanic', CAST(mechanic1_id AS VARCHAR), count(*) FROM w GROUP BY mechanic1_id
UNION ALL SELECT 'state', state, count(*) FROM w GROUP BY state
UNION ALL SELECT 'qc_status', qc_status, count(*) FROM w GROUP BY qc_status
