-- Updates by app_backend whose stored local time falls on a Saturday (ISO day 6).
SELECT log_id, user_id, action, table_name, record_id, accessed_at
FROM audit_logs
WHERE action = 'UPDATE' AND user_id = 'app_backend' AND isodow(accessed_at) IN (6)
