-- Updates by app_backend on a Saturday or Sunday (ISO days 6 and 7).
SELECT log_id, user_id, action, table_name, record_id, accessed_at
FROM audit_logs
WHERE action = 'UPDATE' AND user_id = 'app_backend' AND isodow(accessed_at) IN (6, 7)
