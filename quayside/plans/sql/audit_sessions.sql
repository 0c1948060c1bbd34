-- Sessions per (session key, user) with first call, distinct requests and calls.
WITH c AS (SELECT DISTINCT ON (id) * FROM call_log)
SELECT session_key, user_id, min(ts) AS first_seen, count(DISTINCT request_id) AS requests,
       count(*) AS calls,
       CAST(user_id AS VARCHAR) || ' (' || strftime(timezone('UTC', min(ts)), '%Y-%m-%d %H:%M:%S') || ')' AS name
FROM c WHERE session_key IS NOT NULL GROUP BY session_key, user_id
