-- Well-formed calls, each id once, with their UTC day.
SELECT DISTINCT ON (id) id, ts, model, res_id, method, user_id, CAST(timezone('UTC', ts) AS DATE) AS day
FROM call_log
WHERE id IS NOT NULL AND ts IS NOT NULL AND model IS NOT NULL AND method IS NOT NULL AND res_id IS NOT NULL
