-- Inserts, updates and deletes outside Monday-Friday 08:00-18:00, one row per log_id.
SELECT DISTINCT log_id, user_id, action, table_name, record_id, accessed_at
FROM audit_logs
WHERE action IN ('INSERT', 'UPDATE', 'DELETE') AND accessed_at IS NOT NULL
  AND (isodow(accessed_at) IN (6, 7) OR hour(accessed_at) < 8 OR hour(accessed_at) >= 18)
