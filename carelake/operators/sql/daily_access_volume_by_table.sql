-- Per access day and table: distinct accesses, distinct users, distinct updates.
WITH d AS (SELECT DISTINCT log_id, user_id, action, table_name, accessed_at FROM audit_logs
           WHERE accessed_at IS NOT NULL AND log_id IS NOT NULL)
SELECT CAST(accessed_at AS DATE) AS access_date, table_name, count(*) AS accesses,
       count(DISTINCT user_id) AS distinct_users, count(*) FILTER (WHERE action = 'UPDATE') AS updates
FROM d GROUP BY 1, 2
